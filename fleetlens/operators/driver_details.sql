-- Drivers with vehicle, caption and the vehicle an edit form preselects.
WITH first_vehicle AS (SELECT vehicle_id FROM vehicles ORDER BY plate, vehicle_id LIMIT 1)
SELECT d.driver_id, d.name, d.vehicle_id, v.plate, v.model, d.registered_on,
       CASE WHEN v.plate IS NOT NULL AND v.plate <> '' THEN v.plate || ' - ' || v.model ELSE 'Sem veículo' END AS vehicle_caption,
       CASE WHEN v.vehicle_id IS NOT NULL THEN d.vehicle_id ELSE (SELECT vehicle_id FROM first_vehicle) END AS default_vehicle_id
FROM drivers d LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
