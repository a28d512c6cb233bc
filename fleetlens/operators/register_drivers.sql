-- Classification of driver registrations.
WITH k AS (
  SELECT s.*, CASE WHEN name IS NULL OR name = '' OR vehicle_id IS NULL THEN 'missing_field'
                   WHEN vehicle_id NOT IN (SELECT vehicle_id FROM vehicles) THEN 'unknown_parent' END AS reason
  FROM driver_submissions s
)
SELECT seq, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(driver_id) FROM drivers)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END::BIGINT AS driver_id,
       name, vehicle_id, CASE WHEN reason IS NULL THEN submitted_at::DATE END AS registered_on
FROM k
