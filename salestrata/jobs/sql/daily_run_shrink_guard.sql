WITH RECURSIVE records AS (
  SELECT * FROM export_rows WHERE NOT is_header
), mornings AS (
  SELECT export_date, row_number() OVER (ORDER BY export_date) AS morning,
    count(fields) AS record_count,
    count(DISTINCT list_resize(fields, 9)[6:9]) FILTER (fields IS NOT NULL) AS customers
  FROM (SELECT DISTINCT export_date FROM export_lines) LEFT JOIN records USING (export_date)
  GROUP BY export_date
), stored(morning, stored_date, stored_rows) AS (
  SELECT 0::BIGINT, NULL::DATE, 0::BIGINT
  UNION ALL
  SELECT m.morning, if(5 * record_count < 4 * stored_rows, stored_date, export_date),
    if(5 * record_count < 4 * stored_rows, stored_rows, record_count)
  FROM stored s JOIN mornings m ON m.morning = s.morning + 1
), accepted AS (
  SELECT stored_date AS export_date, row_number() OVER (ORDER BY stored_date) AS run
  FROM (SELECT DISTINCT stored_date FROM stored WHERE stored_date IS NOT NULL)
), orders AS (
  SELECT export_date, run, fields[2] AS order_id, [dates[4]::VARCHAR, fields[5], fields[10]] AS details
  FROM records JOIN accepted USING (export_date)
  WHERE fields[2] IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY run, fields[2]
    ORDER BY dates[3] NULLS FIRST, dates[4] NULLS FIRST, fields[5] NULLS FIRST, fields[10] NULLS FIRST
  ) = 1
), closings AS (
  SELECT later.export_date
  FROM orders earlier JOIN orders later ON earlier.order_id = later.order_id AND later.run = earlier.run + 1
  WHERE earlier.details IS DISTINCT FROM later.details
), counted AS (
  SELECT m.export_date, layer, m.record_count, stored_date,
    CASE layer
      WHEN 'gold_customer' THEN (SELECT customers FROM mornings WHERE export_date = stored_date)
      WHEN 'gold_sales' THEN (SELECT count(*) FROM orders WHERE export_date = stored_date)
        + (SELECT count(*) FROM closings WHERE export_date <= stored_date)
      ELSE stored_rows
    END AS row_count
  FROM mornings m JOIN stored USING (morning),
    (VALUES ('bronze'), ('silver'), ('gold_customer'), ('gold_sales')) AS layers(layer)
)
SELECT export_date, layer, if(export_date = stored_date, 'published', 'refused') AS outcome,
  record_count, row_count,
  if(row_count > 0, timezone('UTC', stored_date + INTERVAL 7 HOUR), NULL) AS execution_datetime
FROM counted
