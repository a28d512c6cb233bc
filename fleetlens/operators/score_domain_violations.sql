-- Evaluations with a score outside 1..5 and the offending criteria in order.
WITH b AS (
  SELECT evaluation_id, driver_id,
         list_filter([CASE WHEN maintenance_cost NOT BETWEEN 1 AND 5 THEN 'maintenance_cost' END,
                      CASE WHEN fleet_availability NOT BETWEEN 1 AND 5 THEN 'fleet_availability' END,
                      CASE WHEN production_targets NOT BETWEEN 1 AND 5 THEN 'production_targets' END,
                      CASE WHEN work_safety NOT BETWEEN 1 AND 5 THEN 'work_safety' END,
                      CASE WHEN checklist_completion NOT BETWEEN 1 AND 5 THEN 'checklist_completion' END,
                      CASE WHEN maintenance_knowledge NOT BETWEEN 1 AND 5 THEN 'maintenance_knowledge' END,
                      CASE WHEN communication NOT BETWEEN 1 AND 5 THEN 'communication' END], lambda x: x IS NOT NULL) AS bad_criteria
  FROM evaluations
)
SELECT * FROM b WHERE len(bad_criteria) > 0
