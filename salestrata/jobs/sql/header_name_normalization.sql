SELECT file_name, column_position, header_name,
  replace(lower(header_name), ' ', '_') AS column_name,
  lower(trim(regexp_replace(
    regexp_replace(header_name, '([a-z])([A-Z])', '\1_\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'
  ), '_')) AS snake_name,
  count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM csv_headers
