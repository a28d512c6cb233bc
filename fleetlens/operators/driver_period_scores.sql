-- Mean score per driver and vehicle period; the first period is open towards the past.
WITH del AS (SELECT driver_id, min(seq) AS dseq, arg_min(changed_at, seq) AS dat FROM driver_changes
             WHERE action = 'delete' GROUP BY driver_id),
p AS (
  SELECT driver_id, NULL::BIGINT AS seq, vehicle_id, registered_on::TIMESTAMP AS valid_from FROM drivers
  UNION ALL
  SELECT c.driver_id, c.seq, c.vehicle_id, c.changed_at FROM driver_changes c LEFT JOIN del USING (driver_id)
  WHERE c.action = 'update' AND c.driver_id IN (SELECT driver_id FROM drivers)
    AND c.name IS NOT NULL AND c.name <> '' AND c.vehicle_id IN (SELECT vehicle_id FROM vehicles)
    AND (del.dseq IS NULL OR c.seq < del.dseq)
), h AS (
  SELECT p.*, coalesce(lead(p.valid_from) OVER (PARTITION BY p.driver_id ORDER BY p.seq ASC NULLS FIRST), del.dat) AS valid_to
  FROM p LEFT JOIN del USING (driver_id)
)
SELECT h.driver_id, h.seq, h.vehicle_id, h.valid_from, h.valid_to, count(*)::BIGINT AS evaluation_count,
       sum(e.maintenance_cost + e.fleet_availability + e.production_targets + e.work_safety
           + e.checklist_completion + e.maintenance_knowledge + e.communication)::DOUBLE / (7 * count(*)) AS mean_score
FROM h JOIN evaluations e ON e.driver_id = h.driver_id
 AND (h.seq IS NULL OR e.evaluated_at >= h.valid_from)
 AND (h.valid_to IS NULL OR e.evaluated_at < h.valid_to)
GROUP BY h.driver_id, h.seq, h.vehicle_id, h.valid_from, h.valid_to
