-- Per exact evaluator text: evaluations, drivers covered, mean given, active period.
SELECT evaluator, count(*)::BIGINT AS evaluation_count, count(DISTINCT driver_id)::BIGINT AS driver_count,
       sum(maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS mean_score,
       min(evaluated_at) AS first_at, max(evaluated_at) AS last_at
FROM evaluations GROUP BY evaluator
