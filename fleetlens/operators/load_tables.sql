-- Row counts of the three stored tables.
SELECT 'vehicles' AS table_name, count(*)::BIGINT AS row_count FROM vehicles
UNION ALL SELECT 'drivers', count(*)::BIGINT FROM drivers
UNION ALL SELECT 'evaluations', count(*)::BIGINT FROM evaluations
