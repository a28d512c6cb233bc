-- Evaluations and mean per evaluator and driver.
SELECT evaluator, driver_id, count(*)::BIGINT AS evaluation_count,
       sum(maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS mean_score
FROM evaluations WHERE driver_id IS NOT NULL GROUP BY evaluator, driver_id
