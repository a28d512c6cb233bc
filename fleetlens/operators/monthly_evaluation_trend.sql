-- Per calendar month: evaluations, mean score, distinct drivers.
SELECT date_trunc('month', evaluated_at)::DATE AS month, count(*)::BIGINT AS evaluation_count,
       sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication))::DOUBLE / (7 * count(*)) AS mean_score, count(DISTINCT driver_id)::BIGINT AS driver_count
FROM evaluations GROUP BY 1
