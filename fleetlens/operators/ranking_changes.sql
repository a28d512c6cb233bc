-- Positions on 2025-01-01 and 2026-01-01 and the move between them.
WITH b AS (
  SELECT driver_id, row_number() OVER (ORDER BY sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication))::DOUBLE / (7 * count(*)) DESC, driver_id)::BIGINT AS p
  FROM evaluations WHERE evaluated_at < TIMESTAMP '2025-01-01 00:00:00' AND driver_id IN (SELECT driver_id FROM drivers)
  GROUP BY driver_id
), a AS (
  SELECT driver_id, row_number() OVER (ORDER BY sum((maintenance_cost + fleet_availability + production_targets + work_safety + checklist_completion + maintenance_knowledge + communication))::DOUBLE / (7 * count(*)) DESC, driver_id)::BIGINT AS p
  FROM evaluations WHERE evaluated_at < TIMESTAMP '2026-01-01 00:00:00' AND driver_id IN (SELECT driver_id FROM drivers)
  GROUP BY driver_id
)
SELECT coalesce(b.driver_id, a.driver_id) AS driver_id, b.p AS position_before, a.p AS position_after, b.p - a.p AS change
FROM b FULL OUTER JOIN a ON a.driver_id = b.driver_id
