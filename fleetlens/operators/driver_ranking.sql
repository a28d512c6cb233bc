-- Evaluated stored drivers ranked by sum(points) / (7 * count), then driver id.
WITH totals AS (
  SELECT driver_id, count(*) AS evaluation_count,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication)::BIGINT AS points_sum
  FROM evaluations WHERE driver_id IS NOT NULL GROUP BY driver_id
), ranked AS (
  SELECT t.driver_id, d.name, v.plate, v.model, t.evaluation_count,
         t.points_sum::DOUBLE / (7 * t.evaluation_count) AS mean_score
  FROM totals t JOIN drivers d ON d.driver_id = t.driver_id
  LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
)
SELECT row_number() OVER (ORDER BY mean_score DESC, driver_id)::BIGINT AS position,
       CASE row_number() OVER (ORDER BY mean_score DESC, driver_id)
         WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉'
         ELSE CAST(row_number() OVER (ORDER BY mean_score DESC, driver_id) AS VARCHAR) || 'º' END AS medal,
       driver_id, name, plate, model,
       CASE WHEN plate IS NOT NULL AND plate <> '' THEN plate || ' - ' || model ELSE 'Sem veículo' END AS vehicle_caption,
       mean_score, printf('%.2f', mean_score) AS mean_text,
       repeat('⭐', floor(mean_score)::INT) AS stars, evaluation_count
FROM ranked
