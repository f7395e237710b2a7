WITH files AS (
  SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes, min(arrived_at) AS arrived_at
  FROM landing_lines
  WHERE file_name LIKE '%.csv'
  GROUP BY ALL
), records AS (
  SELECT *, count(DISTINCT source_file) OVER (PARTITION BY order_id) > 1 AS shared
  FROM landing_order_days
)
SELECT file_name, size_bytes, arrived_at, count(source_file) AS record_count,
  count(DISTINCT order_id) AS order_count,
  count(DISTINCT order_id) FILTER (shared) AS shared_order_count,
  min(order_day) AS first_order_date, max(order_day) AS last_order_date
FROM files LEFT JOIN records ON file_name = source_file
GROUP BY ALL
