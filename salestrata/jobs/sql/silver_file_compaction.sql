SELECT year(order_date)::INT AS partition_year, month(order_date)::INT AS partition_month,
  count(*) AS line_count, count(DISTINCT row_id) AS row_id_count,
  count(DISTINCT order_id) AS order_count
FROM typed_lines
GROUP BY ALL
