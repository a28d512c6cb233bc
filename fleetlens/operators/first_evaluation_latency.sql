-- Days from registration midnight to the first evaluation.
WITH f AS (SELECT driver_id, min(evaluated_at) AS first_evaluated_at FROM evaluations GROUP BY driver_id)
SELECT d.driver_id, d.registered_on, f.first_evaluated_at,
       (epoch_us(f.first_evaluated_at) - epoch_us(d.registered_on::TIMESTAMP)) / 86400e6 AS latency_days
FROM drivers d JOIN f USING (driver_id)
