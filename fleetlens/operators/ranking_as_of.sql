-- Ranking of current drivers by evaluations made before 2025-07-01.
WITH t AS (
  SELECT driver_id, count(*)::BIGINT AS evaluation_count, sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication))::DOUBLE / (7 * count(*)) AS mean_score
  FROM evaluations WHERE evaluated_at < TIMESTAMP '2025-07-01 00:00:00'
    AND driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id
)
SELECT row_number() OVER (ORDER BY mean_score DESC, driver_id)::BIGINT AS position, driver_id, mean_score, evaluation_count FROM t
