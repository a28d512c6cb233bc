-- The ten best-ranked evaluated stored drivers.
WITH totals AS (
  SELECT driver_id, count(*) AS n,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication) AS p
  FROM evaluations WHERE driver_id IS NOT NULL GROUP BY driver_id
), ranked AS (
  SELECT t.driver_id, d.name, t.p::DOUBLE / (7 * t.n) AS mean_score,
         row_number() OVER (ORDER BY t.p::DOUBLE / (7 * t.n) DESC, t.driver_id)::BIGINT AS position
  FROM totals t JOIN drivers d USING (driver_id)
)
SELECT position, driver_id, name, mean_score FROM ranked WHERE position <= 10
