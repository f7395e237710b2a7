SELECT * FROM merged_history
UNION ALL
SELECT order_id, order_date, ship_date, ship_mode, city, false, start_date,
  TIMESTAMPTZ '2019-09-01 07:00:00+00'
FROM judged_versions
WHERE missing
