-- Per exact city text: vehicles, owned, rented, distinct types, drivers assigned.
SELECT v.city, count(*)::BIGINT AS vehicle_count,
       count(*) FILTER (WHERE ownership = 'Próprio')::BIGINT AS owned_count,
       count(*) FILTER (WHERE ownership = 'Alugado')::BIGINT AS rented_count,
       count(DISTINCT vehicle_type)::BIGINT AS type_count,
       coalesce(sum((SELECT count(*) FROM drivers d WHERE d.vehicle_id = v.vehicle_id)), 0)::BIGINT AS driver_count
FROM vehicles v GROUP BY v.city
