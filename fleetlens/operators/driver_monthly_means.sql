-- Per non-null driver id and month: evaluations and mean score.
SELECT driver_id, date_trunc('month', evaluated_at)::DATE AS month, count(*)::BIGINT AS evaluation_count,
       sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication))::DOUBLE / (7 * count(*)) AS mean_score
FROM evaluations WHERE driver_id IS NOT NULL GROUP BY 1, 2
