SELECT customer_id, customer_name, segment, country,
  count(order_id) FILTER (order_date >= latest - 30) AS qty_orders_last_1m,
  count(order_id) FILTER (order_date >= latest - INTERVAL 6 MONTH) AS qty_orders_last_6m,
  count(order_id) FILTER (order_date >= latest - INTERVAL 12 MONTH) AS qty_orders_last_12m,
  count(order_id) AS total_quantity_of_orders
FROM (SELECT *, max(order_date) OVER () AS latest FROM updated_lines)
GROUP BY ALL
