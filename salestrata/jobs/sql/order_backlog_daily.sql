WITH plausible AS (
  SELECT * FROM current_orders
  WHERE order_date IS NOT NULL AND (ship_date IS NULL OR ship_date >= order_date)
), grid AS (
  SELECT ship_mode, unnest(generate_series(
    (SELECT min(order_date) FROM plausible), (SELECT max(order_date) FROM plausible), INTERVAL 1 DAY
  ))::DATE AS calendar_day
  FROM (SELECT DISTINCT ship_mode FROM plausible)
)
SELECT g.ship_mode, calendar_day,
  count(*) FILTER (order_date = calendar_day) AS placed_count,
  count(*) FILTER (ship_date = calendar_day) AS shipped_count,
  count(*) FILTER (order_date <= calendar_day AND (ship_date IS NULL OR ship_date > calendar_day))
    AS waiting_count
FROM grid g JOIN plausible p ON g.ship_mode IS NOT DISTINCT FROM p.ship_mode
GROUP BY ALL
