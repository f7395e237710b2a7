WITH header AS (
  SELECT fields AS names FROM export_rows WHERE is_header ORDER BY export_date, file_name LIMIT 1
), columns AS (
  SELECT generate_subscripts(names, 1)::INT AS column_position,
    replace(lower(unnest(names)), ' ', '_') AS column_name
  FROM header
), cells AS (
  SELECT export_date || '/' || file_name AS source_path, column_position, column_name,
    column_name IN ('order_date', 'ship_date') AS day_first,
    if(day_first, dates[column_position]::VARCHAR, fields[column_position]) AS v
  FROM export_rows, columns
  WHERE NOT is_header
), types AS (
  SELECT column_position,
    CASE
      WHEN bool_or(day_first) THEN 'date'
      WHEN count(v) = 0 THEN 'string'
      WHEN count(v) = count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'int'
      WHEN count(v) = count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+'))
        THEN 'bigint'
      WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
      WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
      WHEN count(v) = count(try_cast(v AS DATE))
        FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v NOT LIKE '0000%') THEN 'date'
      ELSE 'string'
    END AS data_type
  FROM cells
  GROUP BY column_position
)
SELECT source_path, column_position, column_name, data_type,
  count(*) AS row_count, count(v) AS filled_count,
  CASE
    WHEN data_type IN ('int', 'bigint') THEN count(DISTINCT try_cast(v AS BIGINT))
    WHEN data_type = 'double' THEN count(DISTINCT try_cast(v AS DOUBLE))
    WHEN data_type = 'boolean' THEN count(DISTINCT lower(v))
    ELSE count(DISTINCT v)
  END AS distinct_count,
  if(data_type IN ('int', 'bigint', 'double'), fsum(try_cast(v AS DOUBLE)), NULL) AS value_sum
FROM cells JOIN types USING (column_position)
GROUP BY source_path, column_position, column_name, data_type
