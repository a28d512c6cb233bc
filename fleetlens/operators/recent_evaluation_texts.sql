-- The five newest evaluations of each driver as labelled lines, with the comment last.
WITH newest AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at DESC, evaluation_id DESC) AS recency
    FROM evaluations WHERE driver_id IS NOT NULL QUALIFY recency <= 5)
SELECT driver_id, recency, evaluation_id,
       ['Custo de Manutenção: ' || maintenance_cost || '/5',
        'Disponibilidade de Frota: ' || fleet_availability || '/5',
        'Metas de Produção: ' || production_targets || '/5',
        'Segurança do Trabalho: ' || work_safety || '/5',
        'Realização de Checklist: ' || checklist_completion || '/5',
        'Conhecimento de Manutenção: ' || maintenance_knowledge || '/5',
        'Comunicação Assertiva: ' || communication || '/5']
       || CASE WHEN comment <> '' THEN ['Comentário: ' || comment] ELSE [] END AS lines
FROM newest
