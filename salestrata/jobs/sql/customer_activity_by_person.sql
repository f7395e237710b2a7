SELECT cluster_id AS person_id, count(DISTINCT customer_id) AS account_count,
  count(order_in_1m) AS qty_orders_last_1m, count(order_in_6m) AS qty_orders_last_6m,
  count(order_in_12m) AS qty_orders_last_12m, count(order_id) AS total_quantity_of_orders
FROM counted_lines JOIN account_clusters USING (customer_id)
GROUP BY cluster_id
