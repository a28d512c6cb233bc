-- One row per evaluated stored driver: label, headline figures, criterion means, newest five ids.
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY evaluated_at DESC, evaluation_id DESC) AS rn
  FROM evaluations WHERE driver_id IN (SELECT driver_id FROM drivers)
), agg AS (
  SELECT driver_id, count(*)::BIGINT AS n,
         sum(maintenance_cost + fleet_availability + production_targets + work_safety
             + checklist_completion + maintenance_knowledge + communication) AS p,
         max(evaluated_at) AS last_at,
         [avg(maintenance_cost), avg(fleet_availability), avg(production_targets), avg(work_safety),
          avg(checklist_completion), avg(maintenance_knowledge), avg(communication)] AS criterion_means,
         list(evaluation_id ORDER BY rn) FILTER (WHERE rn <= 5) AS recent_ids
  FROM e GROUP BY driver_id
)
SELECT a.driver_id,
       d.name || ' - ' || coalesce(v.plate, 'None') || ' ' || coalesce(v.model, 'None') AS label,
       a.p::DOUBLE / (7 * a.n) AS mean_score, printf('%.2f', a.p::DOUBLE / (7 * a.n)) AS mean_text,
       repeat('⭐', floor(a.p::DOUBLE / (7 * a.n))::INT) AS stars, a.n AS evaluation_count,
       strftime(a.last_at, '%d/%m/%Y') AS last_evaluated_text, criterion_means, recent_ids
FROM agg a JOIN drivers d USING (driver_id) LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
