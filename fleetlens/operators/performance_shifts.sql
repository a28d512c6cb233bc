-- The earliest best split of each driver's evaluations, with at least five on either side.
WITH scored AS (
    SELECT driver_id, evaluation_id, evaluated_at,
           maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication AS points
    FROM evaluations WHERE driver_id IN (SELECT driver_id FROM drivers)
), placed AS (
    SELECT *, row_number() OVER w - 1 AS i, count(*) OVER d AS n,
           sum(points) OVER w - points AS first_points, sum(points) OVER d AS all_points,
           var_pop(points) OVER d * count(*) OVER d AS deviation
    FROM scored
    WINDOW d AS (PARTITION BY driver_id), w AS (PARTITION BY driver_id ORDER BY evaluated_at, evaluation_id ROWS UNBOUNDED PRECEDING)
), gains AS (
    SELECT *, (i * (n - i))::DOUBLE / n * power((all_points - first_points)::DOUBLE / (n - i) - first_points::DOUBLE / i, 2) AS gain
    FROM placed WHERE i >= 5 AND n - i >= 5 AND i * all_points <> n * first_points
), best AS (
    SELECT *, max(gain) OVER (PARTITION BY driver_id) AS greatest FROM gains
)
SELECT driver_id, evaluation_id, evaluated_at AS shifted_at, i AS before_count, n - i AS after_count,
       first_points::DOUBLE / (7 * i) AS before_mean, (all_points - first_points)::DOUBLE / (7 * (n - i)) AS after_mean,
       least(1, gain / deviation) AS explained
FROM best WHERE gain >= (1 - 1e-9) * greatest
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY i) = 1
