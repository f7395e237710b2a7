SELECT customer_id, customer_name, segment, country,
  count(order_in_1m) AS qty_orders_last_1m, count(order_in_6m) AS qty_orders_last_6m,
  count(order_in_12m) AS qty_orders_last_12m, count(order_id) AS total_quantity_of_orders
FROM counted_lines
GROUP BY ALL
