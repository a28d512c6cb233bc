-- Drivers per registration month, how many were evaluated and their mean.
WITH t AS (SELECT driver_id, count(*) AS n, sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication)) AS p FROM evaluations GROUP BY driver_id)
SELECT date_trunc('month', d.registered_on)::DATE AS cohort_month, count(*)::BIGINT AS driver_count,
       count(t.n)::BIGINT AS evaluated_driver_count, coalesce(sum(t.n), 0)::BIGINT AS evaluation_count,
       CASE WHEN coalesce(sum(t.n), 0) = 0 THEN NULL ELSE sum(t.p)::DOUBLE / (7 * sum(t.n)) END AS mean_score
FROM drivers d LEFT JOIN t USING (driver_id) GROUP BY 1
