-- Evaluations repeating an earlier one's content within 60 seconds.
WITH pairs AS (
  SELECT b.evaluation_id, a.evaluation_id AS a_id,
         epoch_us(b.evaluated_at) - epoch_us(a.evaluated_at) AS delay_us
  FROM evaluations b JOIN evaluations a
    ON a.driver_id IS NOT DISTINCT FROM b.driver_id
   AND a.maintenance_cost = b.maintenance_cost AND a.fleet_availability = b.fleet_availability
   AND a.production_targets = b.production_targets AND a.work_safety = b.work_safety
   AND a.checklist_completion = b.checklist_completion AND a.maintenance_knowledge = b.maintenance_knowledge
   AND a.communication = b.communication
   AND a.comment IS NOT DISTINCT FROM b.comment AND a.evaluator IS NOT DISTINCT FROM b.evaluator
   AND a.evaluation_id < b.evaluation_id
   AND a.evaluated_at <= b.evaluated_at AND b.evaluated_at <= a.evaluated_at + INTERVAL 60 SECOND
)
SELECT evaluation_id, max(a_id) AS original_id, arg_max(delay_us, a_id) / 1e6 AS delay_seconds
FROM pairs GROUP BY evaluation_id
