-- Vehicles, exactly 'Próprio', exactly 'Alugado', distinct types.
SELECT count(*)::BIGINT AS vehicle_count,
       count(*) FILTER (WHERE ownership = 'Próprio')::BIGINT AS owned_count,
       count(*) FILTER (WHERE ownership = 'Alugado')::BIGINT AS rented_count,
       count(DISTINCT vehicle_type)::BIGINT AS type_count
FROM vehicles
