-- Histogram of stored score values per criterion.
WITH long AS (
  SELECT 'maintenance_cost' AS criterion, maintenance_cost AS score FROM evaluations
  UNION ALL SELECT 'fleet_availability', fleet_availability FROM evaluations
  UNION ALL SELECT 'production_targets', production_targets FROM evaluations
  UNION ALL SELECT 'work_safety', work_safety FROM evaluations
  UNION ALL SELECT 'checklist_completion', checklist_completion FROM evaluations
  UNION ALL SELECT 'maintenance_knowledge', maintenance_knowledge FROM evaluations
  UNION ALL SELECT 'communication', communication FROM evaluations
)
SELECT criterion, score::INT AS score, count(*)::BIGINT AS evaluation_count,
       count(*)::DOUBLE / (SELECT count(*) FROM evaluations) AS share
FROM long GROUP BY criterion, score
