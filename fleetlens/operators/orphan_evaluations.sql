-- Evaluations with a null driver id or the id of no stored driver.
SELECT evaluation_id, driver_id,
       CASE WHEN driver_id IS NULL THEN 'null_driver' ELSE 'unknown_driver' END AS issue
FROM evaluations WHERE driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers)
