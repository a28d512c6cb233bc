-- Drivers after replaying the change log: deletes are final, valid earlier edits apply.
WITH del AS (SELECT driver_id, min(seq) AS dseq FROM driver_changes WHERE action = 'delete' GROUP BY driver_id),
e AS (
  SELECT c.* FROM driver_changes c LEFT JOIN del USING (driver_id)
  WHERE c.action = 'update' AND c.name IS NOT NULL AND c.name <> '' AND c.vehicle_id IS NOT NULL
    AND c.vehicle_id IN (SELECT vehicle_id FROM vehicles) AND (del.dseq IS NULL OR c.seq < del.dseq)
), last AS (SELECT driver_id, arg_max(name, seq) AS name, arg_max(vehicle_id, seq) AS vehicle_id FROM e GROUP BY driver_id)
SELECT d.driver_id, coalesce(l.name, d.name) AS name,
       CASE WHEN l.driver_id IS NULL THEN d.vehicle_id ELSE l.vehicle_id END AS vehicle_id, d.registered_on
FROM drivers d LEFT JOIN last l USING (driver_id)
WHERE d.driver_id NOT IN (SELECT driver_id FROM del)
