SELECT ['segment_country', 'segment', 'country', 'all'][grouping(segment, country) + 1] AS grain,
  segment, country, count(DISTINCT customer_id) AS customer_count,
  count(DISTINCT customer_id) FILTER (order_in_12m IS NOT NULL) AS active_count,
  count(order_in_1m) AS qty_orders_last_1m, count(order_in_6m) AS qty_orders_last_6m,
  count(order_in_12m) AS qty_orders_last_12m, count(order_id) AS total_quantity_of_orders
FROM counted_lines
GROUP BY CUBE (segment, country)
HAVING count(*) > 0
