SELECT
  CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS row_id,
  fields[2] AS order_id, fields[3] AS order_date, fields[4] AS ship_date, fields[5] AS ship_mode,
  fields[6] AS customer_id, fields[7] AS customer_name, fields[8] AS segment, fields[9] AS country,
  fields[10] AS city, fields[11] AS postal_code, fields[12] AS product_id, fields[13] AS category,
  fields[14] AS product_name,
  CASE WHEN regexp_full_match(fields[15], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       THEN try_cast(fields[15] AS DOUBLE) END AS sales_amount,
  file_name AS source_file
FROM csv_records
