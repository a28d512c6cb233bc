-- Counts per type and ownership with type subtotals and a grand total.
SELECT vehicle_type, ownership, count(*)::BIGINT AS vehicle_count
FROM vehicles GROUP BY ROLLUP (vehicle_type, ownership)
