-- Drivers assigned to each stored vehicle.
SELECT v.vehicle_id, v.plate, (SELECT count(*) FROM drivers d WHERE d.vehicle_id = v.vehicle_id)::BIGINT AS driver_count
FROM vehicles v
