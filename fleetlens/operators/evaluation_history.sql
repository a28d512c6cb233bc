-- Every evaluation of a non-null driver id, numbered per driver from the newest.
SELECT evaluation_id, driver_id, maintenance_cost, fleet_availability, production_targets, work_safety,
       checklist_completion, maintenance_knowledge, communication, comment, evaluator, evaluated_at,
       (maintenance_cost + fleet_availability + production_targets + work_safety
        + checklist_completion + maintenance_knowledge + communication)::INT AS points,
       (maintenance_cost + fleet_availability + production_targets + work_safety
        + checklist_completion + maintenance_knowledge + communication)::DOUBLE / 7 AS mean_score,
       row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at DESC, evaluation_id DESC)::BIGINT AS history_rank
FROM evaluations WHERE driver_id IS NOT NULL
