-- Evaluation figures for every selection of month, city, vehicle type and ownership.
SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END, CASE WHEN grouping(city) = 0 THEN 'city' END,
                 CASE WHEN grouping(vehicle_type) = 0 THEN 'vehicle_type' END,
                 CASE WHEN grouping(ownership) = 0 THEN 'ownership' END) AS level,
       month, city, vehicle_type, ownership,
       count(*) AS evaluation_count, count(DISTINCT driver_id) AS driver_count, sum(points) / (7.0 * count(*)) AS mean_score
FROM (
  SELECT CAST(date_trunc('month', e.evaluated_at) AS DATE) AS month, v.city, v.vehicle_type, v.ownership, e.driver_id,
         maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication AS points
  FROM evaluations e LEFT JOIN drivers d USING (driver_id) LEFT JOIN vehicles v USING (vehicle_id)
)
GROUP BY CUBE (month, city, vehicle_type, ownership)
HAVING count(*) > 0
