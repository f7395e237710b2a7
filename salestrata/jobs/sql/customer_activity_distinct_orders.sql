SELECT customer_id, customer_name, segment, country,
  count(DISTINCT order_in_1m) AS qty_orders_last_1m,
  count(DISTINCT order_in_6m) AS qty_orders_last_6m,
  count(DISTINCT order_in_12m) AS qty_orders_last_12m,
  count(DISTINCT order_id) AS total_quantity_of_orders
FROM counted_lines
GROUP BY ALL
