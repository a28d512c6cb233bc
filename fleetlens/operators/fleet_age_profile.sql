-- Per model year: vehicles, drivers assigned, their evaluations and mean.
WITH vd AS (
  SELECT v.model_year, d.driver_id FROM vehicles v JOIN drivers d ON d.vehicle_id = v.vehicle_id
), ev AS (
  SELECT vd.model_year, count(*)::BIGINT AS n,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication) AS p
  FROM vd JOIN evaluations e ON e.driver_id = vd.driver_id GROUP BY vd.model_year
)
SELECT y.model_year, y.vehicle_count,
       coalesce((SELECT count(*) FROM vd WHERE vd.model_year = y.model_year), 0)::BIGINT AS driver_count,
       coalesce(ev.n, 0)::BIGINT AS evaluation_count,
       CASE WHEN coalesce(ev.n, 0) = 0 THEN NULL ELSE ev.p::DOUBLE / (7 * ev.n) END AS mean_score
FROM (SELECT model_year, count(*)::BIGINT AS vehicle_count FROM vehicles GROUP BY model_year) y
LEFT JOIN ev USING (model_year)
