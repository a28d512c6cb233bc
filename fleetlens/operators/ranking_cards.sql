-- Ranking cards: medal, name, vehicle, count text, mean text and stars.
WITH t AS (
  SELECT driver_id, count(*)::BIGINT AS n,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS m
  FROM evaluations WHERE driver_id IS NOT NULL GROUP BY driver_id
), r AS (
  SELECT t.*, d.name, v.plate, v.model, row_number() OVER (ORDER BY m DESC, t.driver_id)::BIGINT AS position
  FROM t JOIN drivers d USING (driver_id) LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
)
SELECT position,
       CASE position WHEN 1 THEN '🥇' WHEN 2 THEN '🥈' WHEN 3 THEN '🥉' ELSE position || 'º' END AS medal,
       driver_id, name,
       CASE WHEN plate IS NOT NULL AND plate <> '' THEN plate || ' - ' || model ELSE 'Sem veículo' END AS vehicle_caption,
       n || ' avaliações' AS count_text, printf('%.2f', m) AS mean_text, repeat('⭐', floor(m)::INT) AS stars
FROM r
