WITH marked AS (
  SELECT *, coalesce(start_date > max(end_date) OVER (
    PARTITION BY order_id, order_date, ship_date, ship_mode, city ORDER BY start_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ), true) AS opens
  FROM order_versions
  WHERE end_date > start_date
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (
    PARTITION BY order_id, order_date, ship_date, ship_mode, city ORDER BY start_date
  ) AS island
  FROM marked
)
SELECT order_id, order_date, ship_date, ship_mode, city, bool_or(is_current) AS is_current,
  min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS merged_count
FROM numbered
GROUP BY order_id, order_date, ship_date, ship_mode, city, island
UNION ALL
SELECT * EXCLUDE (file_path, execution_datetime), 1
FROM order_history
WHERE order_id IS NULL OR end_date <= start_date
