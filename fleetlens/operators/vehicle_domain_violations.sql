-- Stored vehicles breaking the registration form's rules.
WITH f AS (
  SELECT vehicle_id,
         vehicle_type NOT IN ('Caminhão', 'Van', 'Carro', 'Moto', 'Ônibus', 'Outro') AS bad_type,
         ownership NOT IN ('Próprio', 'Alugado') AS bad_ownership,
         model_year NOT BETWEEN 1990 AND 2030 AS bad_year,
         (plate = '' OR model = '' OR city = '') AS missing_field
  FROM vehicles
)
SELECT * FROM f WHERE bad_type OR bad_ownership OR bad_year OR missing_field
