SELECT *,
  if(order_date >= latest - 30, order_id, NULL) AS order_in_1m,
  if(order_date >= latest - INTERVAL 6 MONTH, order_id, NULL) AS order_in_6m,
  if(order_date >= latest - INTERVAL 12 MONTH, order_id, NULL) AS order_in_12m
FROM (SELECT *, max(order_date) OVER () AS latest FROM typed_lines)
