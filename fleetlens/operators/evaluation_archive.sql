-- Rows and points per month of evaluation.
SELECT date_trunc('month', evaluated_at)::DATE AS month, count(*)::BIGINT AS row_count,
       sum(maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication)::BIGINT AS points_sum
FROM evaluations GROUP BY 1
