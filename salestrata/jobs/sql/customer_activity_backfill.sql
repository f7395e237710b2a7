WITH month_ends AS (
  SELECT last_day((SELECT max(order_date) FROM typed_lines) - to_months(back::INT)) AS as_of
  FROM range(12) months(back)
)
SELECT as_of, customer_id, customer_name, segment, country,
  count(order_id) FILTER (order_date >= as_of - 30) AS qty_orders_last_1m,
  count(order_id) FILTER (order_date >= as_of - INTERVAL 6 MONTH) AS qty_orders_last_6m,
  count(order_id) FILTER (order_date >= as_of - INTERVAL 12 MONTH) AS qty_orders_last_12m,
  count(order_id) AS total_quantity_of_orders
FROM typed_lines JOIN month_ends ON order_date <= as_of
GROUP BY ALL
