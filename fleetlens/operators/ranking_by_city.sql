-- Evaluated stored drivers ranked within the city of their current vehicle.
WITH t AS (
  SELECT driver_id, count(*)::BIGINT AS evaluation_count,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS mean_score
  FROM evaluations WHERE driver_id IS NOT NULL GROUP BY driver_id
)
SELECT t.driver_id, v.city,
       row_number() OVER (PARTITION BY v.city ORDER BY t.mean_score DESC, t.driver_id)::BIGINT AS position,
       t.mean_score, t.evaluation_count
FROM t JOIN drivers d USING (driver_id) LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
