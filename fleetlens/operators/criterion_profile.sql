-- Seven labelled criterion means per evaluated stored driver.
WITH labels(ordinal, criterion, short_label, long_label) AS (VALUES
  (1, 'maintenance_cost', 'Custo Manutenção', 'Custo de Manutenção'),
  (2, 'fleet_availability', 'Disponib. Frota', 'Disponibilidade de Frota'),
  (3, 'production_targets', 'Metas Produção', 'Metas de Produção'),
  (4, 'work_safety', 'Segurança Trabalho', 'Segurança do Trabalho'),
  (5, 'checklist_completion', 'Realiz. Checklist', 'Realização de Checklist'),
  (6, 'maintenance_knowledge', 'Conhec. Manutenção', 'Conhec. Básico de Manutenção'),
  (7, 'communication', 'Comunicação', 'Comunicação Assertiva')
), long AS (
  SELECT driver_id, 1 AS ordinal, maintenance_cost AS s FROM evaluations
  UNION ALL SELECT driver_id, 2, fleet_availability FROM evaluations
  UNION ALL SELECT driver_id, 3, production_targets FROM evaluations
  UNION ALL SELECT driver_id, 4, work_safety FROM evaluations
  UNION ALL SELECT driver_id, 5, checklist_completion FROM evaluations
  UNION ALL SELECT driver_id, 6, maintenance_knowledge FROM evaluations
  UNION ALL SELECT driver_id, 7, communication FROM evaluations
), means AS (
  SELECT driver_id, ordinal, avg(s) AS mean_score FROM long
  WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id, ordinal
)
SELECT m.driver_id, m.ordinal::INT AS ordinal, l.criterion, l.short_label, l.long_label, m.mean_score,
       printf('%.2f', m.mean_score) AS mean_text, repeat('⭐', floor(m.mean_score)::INT) AS stars
FROM means m JOIN labels l USING (ordinal)
