-- Drivers, evaluations and the overall mean (0.0 without evaluations).
WITH e AS (
  SELECT count(*)::BIGINT AS n,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication) AS p
  FROM evaluations
), m AS (SELECT n, CASE WHEN n = 0 THEN 0.0 ELSE p::DOUBLE / (7 * n) END AS mean_score FROM e)
SELECT (SELECT count(*) FROM drivers)::BIGINT AS driver_count, n AS evaluation_count, mean_score,
       printf('%.2f', mean_score) AS mean_text
FROM m
