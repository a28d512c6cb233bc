-- Label 'name - plate model' to the greatest driver id carrying it.
SELECT d.name || ' - ' || coalesce(v.plate, 'None') || ' ' || coalesce(v.model, 'None') AS label,
       max(d.driver_id) AS driver_id
FROM drivers d LEFT JOIN vehicles v ON v.vehicle_id = d.vehicle_id GROUP BY 1
