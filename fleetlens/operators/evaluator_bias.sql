-- Evaluators with at least twenty evaluations: mean given minus the system mean.
WITH sys AS (
  SELECT sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS m
  FROM evaluations
), g AS (
  SELECT evaluator, count(*)::BIGINT AS evaluation_count,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS mean_score
  FROM evaluations GROUP BY evaluator HAVING count(*) >= 20
)
SELECT evaluator, evaluation_count, mean_score, mean_score - (SELECT m FROM sys) AS bias FROM g
