SELECT file_name, generate_subscripts(fields, 1)::INT AS column_position,
  unnest(fields) AS header_name
FROM csv_rows
WHERE is_header
