WITH steps AS (
  SELECT order_id, start_date, [ship_date::VARCHAR, ship_mode, city] AS details,
    lag(details) OVER (
      PARTITION BY order_id
      ORDER BY start_date, end_date, ship_date NULLS FIRST, ship_mode NULLS FIRST, city NULLS FIRST
    ) AS earlier
  FROM order_versions
), comparisons AS (
  SELECT order_id, start_date AS changed_at,
    unnest(['ship_date', 'ship_mode', 'city']) AS column_name,
    unnest(earlier) AS old_value, unnest(details) AS new_value
  FROM steps
  WHERE earlier IS NOT NULL
)
SELECT * FROM comparisons WHERE old_value IS DISTINCT FROM new_value
