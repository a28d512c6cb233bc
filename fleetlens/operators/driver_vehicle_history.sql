-- Vehicle periods per stored driver from the change log.
WITH del AS (SELECT driver_id, min(seq) AS dseq, arg_min(changed_at, seq) AS dat FROM driver_changes
             WHERE action = 'delete' GROUP BY driver_id),
p AS (
  SELECT driver_id, NULL::BIGINT AS seq, name, vehicle_id, registered_on::TIMESTAMP AS valid_from FROM drivers
  UNION ALL
  SELECT c.driver_id, c.seq, c.name, c.vehicle_id, c.changed_at FROM driver_changes c LEFT JOIN del USING (driver_id)
  WHERE c.action = 'update' AND c.driver_id IN (SELECT driver_id FROM drivers)
    AND c.name IS NOT NULL AND c.name <> '' AND c.vehicle_id IN (SELECT vehicle_id FROM vehicles)
    AND (del.dseq IS NULL OR c.seq < del.dseq)
)
SELECT p.driver_id, p.seq, p.name, p.vehicle_id, p.valid_from,
       coalesce(lead(p.valid_from) OVER (PARTITION BY p.driver_id ORDER BY p.seq ASC NULLS FIRST), del.dat) AS valid_to
FROM p LEFT JOIN del USING (driver_id)
