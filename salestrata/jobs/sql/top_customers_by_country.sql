SELECT country,
  row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, customer_id)::INT AS customer_rank,
  customer_id, count(*) AS qty_orders_last_12m,
  count(*) / sum(count(*)) OVER (PARTITION BY country) AS line_share
FROM counted_lines
WHERE order_in_12m IS NOT NULL AND customer_id IS NOT NULL
GROUP BY country, customer_id
QUALIFY customer_rank <= 10
