-- Streamed evaluation submissions classified once per seq (ids dense by seq in one pass).
WITH s AS (SELECT * FROM evaluation_submissions QUALIFY row_number() OVER (PARTITION BY seq) = 1),
k AS (
  SELECT s.*, CASE WHEN driver_id IS NULL THEN 'missing_field'
       WHEN NOT coalesce(maintenance_cost BETWEEN 1 AND 5 AND fleet_availability BETWEEN 1 AND 5
            AND production_targets BETWEEN 1 AND 5 AND work_safety BETWEEN 1 AND 5
            AND checklist_completion BETWEEN 1 AND 5 AND maintenance_knowledge BETWEEN 1 AND 5
            AND communication BETWEEN 1 AND 5, false) THEN 'out_of_domain'
       WHEN driver_id NOT IN (SELECT driver_id FROM drivers) THEN 'unknown_parent' END AS reason
  FROM s
)
SELECT seq, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(evaluation_id) FROM evaluations)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END::BIGINT AS evaluation_id,
       driver_id,
       CASE WHEN reason IS NULL THEN (maintenance_cost + fleet_availability + production_targets + work_safety
            + checklist_completion + maintenance_knowledge + communication) END::INT AS points,
       coalesce(nullif(evaluator, ''), 'Anônimo') AS evaluator,
       CASE WHEN reason IS NULL THEN submitted_at END AS evaluated_at
FROM k
