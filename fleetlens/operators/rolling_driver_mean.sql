-- Mean over each evaluation and up to four before it, per driver.
SELECT evaluation_id, driver_id,
       count(*) OVER w::INT AS window_count,
       sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication)) OVER w::DOUBLE / (7 * count(*) OVER w) AS rolling_mean
FROM evaluations WHERE driver_id IS NOT NULL
WINDOW w AS (PARTITION BY driver_id ORDER BY evaluated_at, evaluation_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
