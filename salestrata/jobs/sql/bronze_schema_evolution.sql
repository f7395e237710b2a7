WITH loads AS (
  SELECT 1 AS load_no, file_name FROM landing_lines
  GROUP BY file_name HAVING min(arrived_at) < TIMESTAMPTZ '2019-01-01 00:00:00+00'
  UNION
  SELECT 2, file_name FROM landing_lines
), positions AS (
  SELECT file_name, regexp_replace(lower(header_name), '[^a-z0-9]', '', 'g') AS column_name,
    min(column_position) AS column_position
  FROM csv_headers
  GROUP BY ALL
), load_columns AS (
  SELECT DISTINCT load_no, column_name FROM loads JOIN positions USING (file_name)
  WHERE column_name <> ''
)
SELECT load_no, column_name, count(line_no) AS row_count,
  count(fields[column_position]) AS filled_count,
  count(DISTINCT fields[column_position]) AS distinct_count
FROM load_columns
  JOIN loads USING (load_no)
  LEFT JOIN csv_records USING (file_name)
  LEFT JOIN positions USING (file_name, column_name)
GROUP BY ALL
