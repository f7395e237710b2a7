WITH changes AS (
  SELECT * FROM extract_source
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY order_id ORDER BY run_at)
)
SELECT order_id, order_date, ship_date, ship_mode, city, lead(run_at) OVER w IS NULL AS is_current,
  run_at AS start_date, lead(run_at, 1, TIMESTAMPTZ '2020-12-31 00:00:00+00') OVER w AS end_date
FROM changes
WINDOW w AS (PARTITION BY order_id ORDER BY run_at)
