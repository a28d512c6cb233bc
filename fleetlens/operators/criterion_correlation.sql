-- Pearson correlation of every pair of criteria; NULL for a constant column.
WITH pairs AS (
  SELECT 'maintenance_cost' a, 'fleet_availability' b, corr(maintenance_cost, fleet_availability) r, var_pop(maintenance_cost) va, var_pop(fleet_availability) vb FROM evaluations
  UNION ALL SELECT 'maintenance_cost', 'production_targets', corr(maintenance_cost, production_targets), var_pop(maintenance_cost), var_pop(production_targets) FROM evaluations
  UNION ALL SELECT 'maintenance_cost', 'work_safety', corr(maintenance_cost, work_safety), var_pop(maintenance_cost), var_pop(work_safety) FROM evaluations
  UNION ALL SELECT 'maintenance_cost', 'checklist_completion', corr(maintenance_cost, checklist_completion), var_pop(maintenance_cost), var_pop(checklist_completion) FROM evaluations
  UNION ALL SELECT 'maintenance_cost', 'maintenance_knowledge', corr(maintenance_cost, maintenance_knowledge), var_pop(maintenance_cost), var_pop(maintenance_knowledge) FROM evaluations
  UNION ALL SELECT 'maintenance_cost', 'communication', corr(maintenance_cost, communication), var_pop(maintenance_cost), var_pop(communication) FROM evaluations
  UNION ALL SELECT 'fleet_availability', 'production_targets', corr(fleet_availability, production_targets), var_pop(fleet_availability), var_pop(production_targets) FROM evaluations
  UNION ALL SELECT 'fleet_availability', 'work_safety', corr(fleet_availability, work_safety), var_pop(fleet_availability), var_pop(work_safety) FROM evaluations
  UNION ALL SELECT 'fleet_availability', 'checklist_completion', corr(fleet_availability, checklist_completion), var_pop(fleet_availability), var_pop(checklist_completion) FROM evaluations
  UNION ALL SELECT 'fleet_availability', 'maintenance_knowledge', corr(fleet_availability, maintenance_knowledge), var_pop(fleet_availability), var_pop(maintenance_knowledge) FROM evaluations
  UNION ALL SELECT 'fleet_availability', 'communication', corr(fleet_availability, communication), var_pop(fleet_availability), var_pop(communication) FROM evaluations
  UNION ALL SELECT 'production_targets', 'work_safety', corr(production_targets, work_safety), var_pop(production_targets), var_pop(work_safety) FROM evaluations
  UNION ALL SELECT 'production_targets', 'checklist_completion', corr(production_targets, checklist_completion), var_pop(production_targets), var_pop(checklist_completion) FROM evaluations
  UNION ALL SELECT 'production_targets', 'maintenance_knowledge', corr(production_targets, maintenance_knowledge), var_pop(production_targets), var_pop(maintenance_knowledge) FROM evaluations
  UNION ALL SELECT 'production_targets', 'communication', corr(production_targets, communication), var_pop(production_targets), var_pop(communication) FROM evaluations
  UNION ALL SELECT 'work_safety', 'checklist_completion', corr(work_safety, checklist_completion), var_pop(work_safety), var_pop(checklist_completion) FROM evaluations
  UNION ALL SELECT 'work_safety', 'maintenance_knowledge', corr(work_safety, maintenance_knowledge), var_pop(work_safety), var_pop(maintenance_knowledge) FROM evaluations
  UNION ALL SELECT 'work_safety', 'communication', corr(work_safety, communication), var_pop(work_safety), var_pop(communication) FROM evaluations
  UNION ALL SELECT 'checklist_completion', 'maintenance_knowledge', corr(checklist_completion, maintenance_knowledge), var_pop(checklist_completion), var_pop(maintenance_knowledge) FROM evaluations
  UNION ALL SELECT 'checklist_completion', 'communication', corr(checklist_completion, communication), var_pop(checklist_completion), var_pop(communication) FROM evaluations
  UNION ALL SELECT 'maintenance_knowledge', 'communication', corr(maintenance_knowledge, communication), var_pop(maintenance_knowledge), var_pop(communication) FROM evaluations
)
SELECT a AS criterion_a, b AS criterion_b, CASE WHEN va > 0 AND vb > 0 AND NOT isnan(r) THEN r END AS correlation FROM pairs
