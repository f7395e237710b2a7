WITH usable AS (
  SELECT *, max(order_date) OVER () - 28 AS origin
  FROM typed_lines
  WHERE segment IS NOT NULL AND order_id IS NOT NULL AND order_date IS NOT NULL
), grid AS (
  SELECT segment, origin + unnest(range(1, 29))::INT AS forecast_day
  FROM (SELECT DISTINCT segment, origin FROM usable WHERE order_date <= origin)
)
SELECT g.segment, forecast_day, count(DISTINCT order_id) AS actual_orders
FROM grid g LEFT JOIN usable u ON u.segment = g.segment AND u.order_date = forecast_day
GROUP BY ALL
