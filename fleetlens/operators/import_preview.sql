-- First ten staged rows of every workbook whose header row is complete.
WITH ok AS (
  SELECT source_file FROM workbook_files
  WHERE header_cells IS NOT NULL
    AND len(list_filter(['Placa', 'Modelo', 'Tipo de veículo', 'Próprio ou alugado', 'Cidade', 'Ano'],
                        lambda h: NOT coalesce(list_contains(header_cells, h), false))) = 0
), r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.source_file ORDER BY s.source_row) AS rn
  FROM staged_vehicle_rows s WHERE s.source_file IN (SELECT source_file FROM ok)
)
SELECT source_file, source_row, plate, model, vehicle_type, ownership, city, model_year FROM r WHERE rn <= 10
