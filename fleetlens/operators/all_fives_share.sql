-- Per exact evaluator text, share of evaluations with all seven scores at five.
SELECT evaluator, count(*)::BIGINT AS evaluation_count,
       count(*) FILTER (WHERE maintenance_cost = 5 AND fleet_availability = 5 AND production_targets = 5
         AND work_safety = 5 AND checklist_completion = 5 AND maintenance_knowledge = 5 AND communication = 5)::BIGINT AS all_fives_count,
       (count(*) FILTER (WHERE maintenance_cost = 5 AND fleet_availability = 5 AND production_targets = 5
         AND work_safety = 5 AND checklist_completion = 5 AND maintenance_knowledge = 5 AND communication = 5))::DOUBLE / count(*) AS all_fives_share
FROM evaluations GROUP BY evaluator
