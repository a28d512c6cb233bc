-- Per evaluated stored driver, the criterion with the lowest mean (earlier wins ties).
WITH long AS (
  SELECT driver_id, 1 AS o, 'maintenance_cost' AS criterion, maintenance_cost AS s FROM evaluations
  UNION ALL SELECT driver_id, 2, 'fleet_availability', fleet_availability FROM evaluations
  UNION ALL SELECT driver_id, 3, 'production_targets', production_targets FROM evaluations
  UNION ALL SELECT driver_id, 4, 'work_safety', work_safety FROM evaluations
  UNION ALL SELECT driver_id, 5, 'checklist_completion', checklist_completion FROM evaluations
  UNION ALL SELECT driver_id, 6, 'maintenance_knowledge', maintenance_knowledge FROM evaluations
  UNION ALL SELECT driver_id, 7, 'communication', communication FROM evaluations
), means AS (
  SELECT driver_id, o, criterion, avg(s) AS mean_score FROM long
  WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id, o, criterion
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY mean_score, o) AS rn FROM means
)
SELECT driver_id, criterion, mean_score FROM ranked WHERE rn = 1
