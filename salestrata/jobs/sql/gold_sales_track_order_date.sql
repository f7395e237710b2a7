WITH matched AS (
  SELECT v.*, v.changed OR v.order_date IS DISTINCT FROM s.order_date AS closes
  FROM judged_versions v JOIN order_source s ON v.order_id = s.order_id
  WHERE v.is_current
)
SELECT * FROM order_versions WHERE NOT is_current
UNION ALL
SELECT order_id, order_date, ship_date, ship_mode, city, NOT closes, start_date,
  if(closes, TIMESTAMPTZ '2019-09-01 07:00:00+00', end_date)
FROM matched
UNION ALL
SELECT *, true, TIMESTAMPTZ '2019-09-01 07:00:00+00', TIMESTAMPTZ '2020-12-31 00:00:00+00'
FROM order_source
WHERE order_id NOT IN (SELECT order_id FROM matched WHERE NOT closes)
