SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
  coalesce(array_to_string(string_split(customer_name, ' ')[2:], ' '), '') AS customer_last_name,
  segment AS customer_segment, country,
  count(order_id) FILTER (order_day >= latest - 30) AS qty_orders_last_1m,
  count(order_id) FILTER (order_day >= latest - INTERVAL 6 MONTH) AS qty_orders_last_6m,
  count(order_id) FILTER (order_day >= latest - INTERVAL 12 MONTH) AS qty_orders_last_12m,
  count(order_id) AS total_quantity_of_orders,
  TIMESTAMPTZ '2019-09-01 07:00:00+00' AS execution_datetime
FROM (SELECT *, max(order_day) OVER () AS latest FROM landing_order_days)
GROUP BY customer_id, customer_name, segment, country
