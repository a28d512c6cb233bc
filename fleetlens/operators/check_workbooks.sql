-- Header check per uploaded workbook.
WITH m AS (
  SELECT source_file, header_cells,
         list_filter(['Placa', 'Modelo', 'Tipo de veículo', 'Próprio ou alugado', 'Cidade', 'Ano'],
                     lambda h: NOT coalesce(list_contains(header_cells, h), false)) AS missing
  FROM workbook_files
)
SELECT source_file,
       CASE WHEN header_cells IS NULL THEN 'unreadable' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       CASE WHEN header_cells IS NOT NULL AND len(missing) > 0 THEN array_to_string(missing, ', ') END AS missing_columns
FROM m
