-- Ids surviving the cascading deletes of the change log.
WITH ids AS (SELECT DISTINCT driver_id FROM driver_changes WHERE action = 'delete')
SELECT 'drivers' AS table_name, driver_id AS id FROM drivers WHERE driver_id NOT IN (SELECT driver_id FROM ids)
UNION ALL
SELECT 'evaluations', evaluation_id FROM evaluations
WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM ids)
