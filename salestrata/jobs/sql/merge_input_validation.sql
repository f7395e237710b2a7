WITH judged AS (
  SELECT 'target' AS side,
    CASE
      WHEN order_id IS NULL THEN 'null_key'
      WHEN is_current AND count(*) FILTER (is_current) OVER (PARTITION BY order_id) > 1
        THEN 'several_current'
      WHEN start_date >= TIMESTAMPTZ '2019-09-01 07:00:00+00' THEN 'starts_too_late'
      WHEN is_current AND end_date <= TIMESTAMPTZ '2019-09-01 07:00:00+00' THEN 'open_end_passed'
    END AS reason,
    * EXCLUDE (file_path, execution_datetime)
  FROM order_history
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'source', 'null_key', order_id, order_date, ship_date, ship_mode, city, NULL, NULL, NULL
FROM typed_lines
WHERE order_id IS NULL
