-- System-wide mean of each criterion over all evaluations.
WITH a AS (SELECT count(*)::BIGINT AS n, avg(maintenance_cost) c1, avg(fleet_availability) c2, avg(production_targets) c3,
                  avg(work_safety) c4, avg(checklist_completion) c5, avg(maintenance_knowledge) c6, avg(communication) c7
           FROM evaluations)
SELECT 1 AS ordinal, 'maintenance_cost' AS criterion, c1 AS mean_score, n AS evaluation_count FROM a
UNION ALL SELECT 2, 'fleet_availability', c2, n FROM a
UNION ALL SELECT 3, 'production_targets', c3, n FROM a
UNION ALL SELECT 4, 'work_safety', c4, n FROM a
UNION ALL SELECT 5, 'checklist_completion', c5, n FROM a
UNION ALL SELECT 6, 'maintenance_knowledge', c6, n FROM a
UNION ALL SELECT 7, 'communication', c7, n FROM a
