-- Drivers not evaluated in the 90 days before 2026-07-01, never-evaluated ones included.
WITH l AS (
  SELECT driver_id, max(evaluated_at) AS last_evaluated_at FROM evaluations
  WHERE evaluated_at < TIMESTAMP '2026-07-01 00:00:00' GROUP BY driver_id
)
SELECT d.driver_id, d.name, l.last_evaluated_at,
       (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.last_evaluated_at)) / 86400e6 AS days_since
FROM drivers d LEFT JOIN l USING (driver_id)
WHERE l.last_evaluated_at IS NULL OR l.last_evaluated_at < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
