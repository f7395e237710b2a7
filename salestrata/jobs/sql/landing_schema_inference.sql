WITH cells AS (
  SELECT header_name, fields[column_position] AS v
  FROM csv_headers LEFT JOIN csv_records USING (file_name)
  WHERE header_name <> ''
)
SELECT header_name,
  CASE count(v)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(v AS INT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'int'
    WHEN count(try_cast(v AS BIGINT)) FILTER (regexp_full_match(v, '[+-]?\d+')) THEN 'bigint'
    WHEN count_if(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
    WHEN count_if(lower(v) IN ('true', 'false')) THEN 'boolean'
    WHEN count(try_cast(v AS DATE))
      FILTER (regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v NOT LIKE '0000%') THEN 'date'
    ELSE 'string'
  END AS inferred_type,
  count(v) AS value_count,
  count(v) FILTER (regexp_full_match(v, '0\d+')) AS leading_zero_count
FROM cells
GROUP BY header_name
