-- The fleet report under Portuguese column names.
SELECT plate AS Placa, model AS Modelo, vehicle_type AS Tipo, ownership AS Status, city AS Cidade, model_year AS Ano FROM vehicles
