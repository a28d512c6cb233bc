-- Spread of per-evaluation means for stored drivers with two or more evaluations.
SELECT driver_id, count(*)::BIGINT AS evaluation_count,
       avg((maintenance_cost + fleet_availability + production_targets + work_safety
            + checklist_completion + maintenance_knowledge + communication)::DOUBLE / 7) AS mean_score,
       stddev_samp((maintenance_cost + fleet_availability + production_targets + work_safety
            + checklist_completion + maintenance_knowledge + communication)::DOUBLE / 7) AS stddev_score
FROM evaluations WHERE driver_id IN (SELECT driver_id FROM drivers)
GROUP BY driver_id HAVING count(*) >= 2
