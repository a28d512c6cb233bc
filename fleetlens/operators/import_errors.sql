-- One message per rejected staged row.
WITH c AS (
  SELECT source_file, source_row,
         upper(regexp_replace(plate, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS plate, regexp_replace(model, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS model, regexp_replace(vehicle_type, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS vehicle_type,
         regexp_replace(ownership, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS ownership, regexp_replace(city, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS city,
         CASE WHEN regexp_matches(regexp_replace(model_year, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(regexp_extract(regexp_replace(model_year, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS model_year
  FROM staged_vehicle_rows
), r AS (
  SELECT *, CASE WHEN model_year IS NULL THEN 'invalid_year'
                 WHEN plate IS NULL OR model IS NULL OR vehicle_type IS NULL OR ownership IS NULL OR city IS NULL
                 THEN 'missing_field' END AS r1
  FROM c
), firsts AS (
  SELECT arg_min(source_file, (source_file, source_row)) AS source_file,
         arg_min(source_row, (source_file, source_row)) AS source_row
  FROM r WHERE r1 IS NULL AND plate NOT IN (SELECT plate FROM vehicles) GROUP BY plate
), k AS (
  SELECT r.*, coalesce(r1, CASE WHEN f.source_row IS NULL THEN 'duplicate_plate' END) AS reason
  FROM r LEFT JOIN firsts f USING (source_file, source_row)
), classified AS (
  SELECT source_file, source_row, reason,
         CASE WHEN reason IS NULL THEN (SELECT max(vehicle_id) FROM vehicles)
              + row_number() OVER (PARTITION BY reason IS NULL ORDER BY source_file, source_row) END::BIGINT AS vehicle_id,
         plate, model_year
  FROM k
)
SELECT source_file, source_row, reason, 'Linha ' || source_row || ': ' || reason AS message
FROM classified WHERE reason IS NOT NULL
