-- A version survives unless it was still current when its order dropped out of an export.
SELECT order_id, order_date, ship_date, ship_mode, city, is_current, start_date, end_date,
  (SELECT max(run_at) FROM typed_extracts) AS execution_datetime
FROM extract_stretches v
WHERE is_current
  OR EXISTS (SELECT 1 FROM extract_source s WHERE s.order_id = v.order_id AND s.run_at = v.end_date)
