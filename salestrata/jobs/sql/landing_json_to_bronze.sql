WITH objects AS (
  SELECT file_name, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS j
  FROM landing_lines
  WHERE file_name LIKE '%.json'
)
SELECT
  CASE WHEN json_type(j -> 'Row ID') IN ('BIGINT', 'UBIGINT')
       THEN try_cast(j ->> 'Row ID' AS BIGINT) END AS row_id,
  j ->> 'Order ID' AS order_id, j ->> 'Order Date' AS order_date, j ->> 'Ship Date' AS ship_date,
  j ->> 'Ship Mode' AS ship_mode, j ->> 'Customer ID' AS customer_id,
  j ->> 'Customer Name' AS customer_name, j ->> 'Segment' AS segment, j ->> 'Country' AS country,
  j ->> 'City' AS city, j ->> 'Postal Code' AS postal_code, j ->> 'Product ID' AS product_id,
  j ->> 'Category' AS category, j ->> 'Product Name' AS product_name,
  CASE WHEN json_type(j -> 'Sales Amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN (j ->> 'Sales Amount')::DOUBLE END AS sales_amount,
  file_name AS source_file, TIMESTAMPTZ '2019-09-01 07:00:00+00' AS execution_datetime
FROM objects
WHERE json_type(j) = 'OBJECT'
