-- Mean of the last three evaluations minus the first three, drivers with six or more.
WITH r AS (
  SELECT driver_id, (maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication) AS p,
         row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at, evaluation_id) AS rf,
         row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at DESC, evaluation_id DESC) AS rl
  FROM evaluations WHERE driver_id IN (SELECT driver_id FROM drivers)
), g AS (
  SELECT driver_id, sum(p) FILTER (WHERE rf <= 3)::DOUBLE / 21 AS first_mean,
         sum(p) FILTER (WHERE rl <= 3)::DOUBLE / 21 AS last_mean
  FROM r GROUP BY driver_id HAVING count(*) >= 6
)
SELECT driver_id, first_mean, last_mean, last_mean - first_mean AS improvement FROM g
