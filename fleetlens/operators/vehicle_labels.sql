-- Label 'plate - model (city)' to vehicle id; the greatest plate wins a collision.
SELECT plate || ' - ' || model || ' (' || city || ')' AS label, arg_max(vehicle_id, plate) AS vehicle_id
FROM vehicles GROUP BY 1
