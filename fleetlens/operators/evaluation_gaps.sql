-- Seconds since the same driver's previous evaluation.
WITH s AS (
  SELECT evaluation_id, driver_id, evaluated_at,
         lag(evaluation_id) OVER w AS previous_evaluation_id, lag(evaluated_at) OVER w AS prev_at
  FROM evaluations WHERE driver_id IS NOT NULL
  WINDOW w AS (PARTITION BY driver_id ORDER BY evaluated_at, evaluation_id)
)
SELECT evaluation_id, driver_id, previous_evaluation_id, (epoch_us(evaluated_at) - epoch_us(prev_at)) / 1e6 AS gap_seconds
FROM s WHERE previous_evaluation_id IS NOT NULL
