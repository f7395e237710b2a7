-- Each export's order, with the first later export that doesn't hold it with the same details.
WITH bounded AS (
  SELECT s.*, (
    SELECT min(r.run_at)
    FROM (SELECT DISTINCT run_at FROM typed_extracts) r
    WHERE r.run_at > s.run_at AND NOT EXISTS (
      SELECT 1 FROM extract_source t
      WHERE t.run_at = r.run_at AND t.order_id = s.order_id
        AND t.details IS NOT DISTINCT FROM s.details
    )
  ) AS ended_at
  FROM extract_source s
)
SELECT order_id, order_date, ship_date, ship_mode, city, ended_at IS NULL AS is_current,
  run_at AS start_date, coalesce(ended_at, TIMESTAMPTZ '2020-12-31 00:00:00+00') AS end_date
FROM bounded
QUALIFY row_number() OVER (PARTITION BY order_id, ended_at ORDER BY run_at) = 1
