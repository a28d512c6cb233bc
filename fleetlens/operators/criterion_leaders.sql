-- Best stored driver per criterion among drivers with at least five evaluations.
WITH long AS (
  SELECT driver_id, 1 AS ordinal, 'maintenance_cost' AS criterion, maintenance_cost AS s FROM evaluations
  UNION ALL SELECT driver_id, 2, 'fleet_availability', fleet_availability FROM evaluations
  UNION ALL SELECT driver_id, 3, 'production_targets', production_targets FROM evaluations
  UNION ALL SELECT driver_id, 4, 'work_safety', work_safety FROM evaluations
  UNION ALL SELECT driver_id, 5, 'checklist_completion', checklist_completion FROM evaluations
  UNION ALL SELECT driver_id, 6, 'maintenance_knowledge', maintenance_knowledge FROM evaluations
  UNION ALL SELECT driver_id, 7, 'communication', communication FROM evaluations
), means AS (
  SELECT driver_id, ordinal, criterion, avg(s) AS mean_score, count(*)::BIGINT AS evaluation_count FROM long
  WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id, ordinal, criterion
  HAVING count(*) >= 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ordinal ORDER BY mean_score DESC, evaluation_count DESC, driver_id) AS rn
  FROM means
)
SELECT ordinal::INT AS ordinal, criterion, driver_id, mean_score, evaluation_count FROM ranked WHERE rn = 1
