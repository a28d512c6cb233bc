-- Plates equal once trimmed of Unicode white space and upper-cased, stored more than once.
WITH n AS (
  SELECT upper(regexp_replace(plate,
           '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g')) AS norm_plate, vehicle_id
  FROM vehicles
)
SELECT norm_plate, count(*)::BIGINT AS vehicle_count, list(vehicle_id ORDER BY vehicle_id) AS vehicle_ids
FROM n GROUP BY norm_plate HAVING count(*) >= 2
