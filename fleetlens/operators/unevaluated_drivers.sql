-- Stored drivers that no evaluation names.
SELECT driver_id, name, registered_on FROM drivers d
WHERE NOT EXISTS (SELECT 1 FROM evaluations e WHERE e.driver_id = d.driver_id)
