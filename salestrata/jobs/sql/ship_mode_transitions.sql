WITH orders_seen AS (
  SELECT DISTINCT order_id, first_value(ship_mode) OVER w AS first_mode,
    last_value(ship_mode) OVER w AS last_mode,
    last_value(ship_date) OVER w - first_value(ship_date) OVER w AS slip
  FROM order_versions
  WINDOW w AS (
    PARTITION BY order_id
    ORDER BY start_date, end_date, ship_date NULLS FIRST, ship_mode NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
  )
)
SELECT first_mode, last_mode, count(*) AS order_count,
  count(*) FILTER (slip > 0) AS postponed_count, count(*) FILTER (slip < 0) AS advanced_count,
  avg(slip) AS mean_slip_days
FROM orders_seen
GROUP BY ALL
