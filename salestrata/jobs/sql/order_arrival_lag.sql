WITH debuts AS (
  SELECT order_date, make_timestamp(epoch_us(start_date))::DATE - order_date AS lag_days
  FROM order_versions
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY start_date, order_date NULLS FIRST) = 1
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS order_count,
  count(*) FILTER (lag_days > 1) AS late_count, avg(lag_days) AS mean_lag_days,
  max(lag_days)::INT AS max_lag_days
FROM debuts
WHERE order_date IS NOT NULL
GROUP BY ALL
