-- Classification of vehicle form submissions.
WITH s AS (
  SELECT seq, upper(plate) AS plate,
         CASE WHEN plate IS NULL OR plate = '' OR model IS NULL OR model = '' OR city IS NULL OR city = '' THEN 'missing_field'
              WHEN coalesce(vehicle_type NOT IN ('Caminhão', 'Van', 'Carro', 'Moto', 'Ônibus', 'Outro'), true)
                OR coalesce(ownership NOT IN ('Próprio', 'Alugado'), true)
                OR coalesce(model_year NOT BETWEEN 1990 AND 2030, true) THEN 'out_of_domain' END AS r1
  FROM vehicle_submissions
), firsts AS (
  SELECT min(seq) AS seq FROM s WHERE r1 IS NULL AND plate NOT IN (SELECT plate FROM vehicles) GROUP BY plate
), k AS (
  SELECT s.seq, s.plate, coalesce(r1, CASE WHEN f.seq IS NULL THEN 'duplicate_plate' END) AS reason
  FROM s LEFT JOIN firsts f USING (seq)
)
SELECT seq, reason,
       CASE WHEN reason IS NULL THEN (SELECT max(vehicle_id) FROM vehicles)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY seq) END::BIGINT AS vehicle_id,
       plate
FROM k
