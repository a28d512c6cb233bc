-- Per evaluated stored driver: criterion means, overall mean, stars, count, latest time.
SELECT e.driver_id,
       avg(maintenance_cost) AS mean_maintenance_cost, avg(fleet_availability) AS mean_fleet_availability,
       avg(production_targets) AS mean_production_targets, avg(work_safety) AS mean_work_safety,
       avg(checklist_completion) AS mean_checklist_completion, avg(maintenance_knowledge) AS mean_maintenance_knowledge,
       avg(communication) AS mean_communication,
       sum(maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)) AS mean_score,
       repeat('⭐', floor(sum(maintenance_cost + fleet_availability + production_targets + work_safety
           + checklist_completion + maintenance_knowledge + communication)::DOUBLE / (7 * count(*)))::INT) AS stars,
       count(*)::BIGINT AS evaluation_count,
       max(evaluated_at) AS last_evaluated_at,
       strftime(max(evaluated_at), '%d/%m/%Y') AS last_evaluated_text
FROM evaluations e WHERE e.driver_id IN (SELECT driver_id FROM drivers)
GROUP BY e.driver_id
