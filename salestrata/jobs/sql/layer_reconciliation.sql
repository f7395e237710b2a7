WITH silver AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS size,
    list_distinct(list(order_id)) AS ids
  FROM typed_lines GROUP BY ALL
), gold AS (
  SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS size,
    list_distinct(list(order_id)) AS ids
  FROM order_history WHERE is_current GROUP BY ALL
)
SELECT coalesce(s.order_month, g.order_month) AS order_month,
  coalesce(s.size, 0) AS silver_lines, coalesce(g.size, 0) AS gold_rows,
  coalesce(len(list_intersect(s.ids, g.ids)), 0) AS orders_in_both,
  coalesce(len(s.ids), 0) - orders_in_both AS orders_only_silver,
  coalesce(len(g.ids), 0) - orders_in_both AS orders_only_gold
FROM silver s FULL JOIN gold g ON s.order_month IS NOT DISTINCT FROM g.order_month
