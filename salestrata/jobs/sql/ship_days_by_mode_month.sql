WITH measured AS (
  SELECT *, if(ship_date >= order_date, ship_date - order_date, NULL)::INT AS days
  FROM current_orders
)
SELECT ship_mode, date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
  count(*) - count(days) AS unmeasured_count, avg(days) AS mean_days,
  list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
  list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days,
  max(days) AS max_days
FROM measured
GROUP BY ALL
