-- Drivers whose non-null vehicle id is not a stored vehicle.
SELECT driver_id, vehicle_id FROM drivers d
WHERE vehicle_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vehicle_id = d.vehicle_id)
