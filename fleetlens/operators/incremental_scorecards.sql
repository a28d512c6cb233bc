-- Per stored driver totals over stored evaluations plus accepted submissions (one per seq).
WITH s AS (SELECT * FROM evaluation_submissions QUALIFY row_number() OVER (PARTITION BY seq) = 1),
acc AS (
  SELECT driver_id, maintenance_cost + fleet_availability + production_targets + work_safety
         + checklist_completion + maintenance_knowledge + communication AS p, submitted_at AS t_at
  FROM s WHERE driver_id IN (SELECT driver_id FROM drivers)
    AND coalesce(maintenance_cost BETWEEN 1 AND 5 AND fleet_availability BETWEEN 1 AND 5
        AND production_targets BETWEEN 1 AND 5 AND work_safety BETWEEN 1 AND 5
        AND checklist_completion BETWEEN 1 AND 5 AND maintenance_knowledge BETWEEN 1 AND 5
        AND communication BETWEEN 1 AND 5, false)
), allrows AS (
  SELECT driver_id, maintenance_cost + fleet_availability + production_targets + work_safety
         + checklist_completion + maintenance_knowledge + communication AS p, evaluated_at AS t_at
  FROM evaluations WHERE driver_id IN (SELECT driver_id FROM drivers)
  UNION ALL SELECT * FROM acc
)
SELECT driver_id, count(*)::BIGINT AS evaluation_count, sum(p)::BIGINT AS points_sum,
       sum(p)::DOUBLE / (7 * count(*)) AS mean_score, max(t_at) AS last_evaluated_at
FROM allrows GROUP BY driver_id
