SELECT year(order_date)::INT AS partition_year, month(order_date)::INT AS partition_month,
  count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  count(DISTINCT order_date) AS day_count
FROM typed_lines
GROUP BY ALL
