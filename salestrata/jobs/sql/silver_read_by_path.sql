SELECT stage, date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
  count(DISTINCT order_id) AS order_count, count(update_id) AS updated_count
FROM (
  SELECT 'loaded' AS stage, order_id, order_date, NULL AS update_id FROM typed_lines
  UNION ALL
  SELECT 'updated', order_id, order_date, update_id FROM updated_lines
)
GROUP BY ALL
