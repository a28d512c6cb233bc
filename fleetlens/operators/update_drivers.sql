-- Drivers after applying the last valid edit of each.
WITH e AS (
  SELECT * FROM driver_changes
  WHERE action = 'update' AND name IS NOT NULL AND name <> '' AND vehicle_id IS NOT NULL
    AND vehicle_id IN (SELECT vehicle_id FROM vehicles)
), last AS (SELECT driver_id, arg_max(name, seq) AS name, arg_max(vehicle_id, seq) AS vehicle_id FROM e GROUP BY driver_id)
SELECT d.driver_id, coalesce(l.name, d.name) AS name,
       CASE WHEN l.driver_id IS NULL THEN d.vehicle_id ELSE l.vehicle_id END AS vehicle_id, d.registered_on
FROM drivers d LEFT JOIN last l USING (driver_id)
