-- All vehicles numbered by plate in byte order.
SELECT *, row_number() OVER (ORDER BY plate, vehicle_id)::BIGINT AS list_position FROM vehicles
