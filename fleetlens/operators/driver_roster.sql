-- Every driver with the vehicle's details, display fallbacks and name order.
SELECT d.driver_id, d.name, v.plate, v.model, v.vehicle_type, v.city, d.registered_on,
       CASE WHEN v.plate IS NOT NULL AND v.plate <> '' THEN v.plate || ' - ' || v.model ELSE 'Veículo não encontrado' END AS vehicle_caption,
       coalesce(nullif(v.city, ''), 'N/A') AS city_text,
       row_number() OVER (ORDER BY d.name, d.driver_id)::BIGINT AS roster_position
FROM drivers d LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id
