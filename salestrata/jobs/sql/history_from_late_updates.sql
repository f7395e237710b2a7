WITH states AS (
  SELECT *, [ship_date::VARCHAR, ship_mode, city] AS details
  FROM typed_updates
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
  SELECT * FROM states
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY order_id ORDER BY changed_at)
)
SELECT order_id, order_date, ship_date, ship_mode, city,
  lead(changed_at) OVER w IS NULL AS is_current, changed_at AS start_date,
  lead(changed_at, 1, TIMESTAMPTZ '2020-12-31 00:00:00+00') OVER w AS end_date
FROM changes
WINDOW w AS (PARTITION BY order_id ORDER BY changed_at)
