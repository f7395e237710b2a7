WITH edited AS (
  SELECT order_id, order_date, ship_date, ship_mode, city
  FROM typed_updates
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), judged AS (
  SELECT v.*, v.is_current AND s.order_id IS NOT NULL AND (
    v.ship_date IS DISTINCT FROM s.ship_date OR v.ship_mode IS DISTINCT FROM s.ship_mode
    OR v.city IS DISTINCT FROM s.city
  ) AS closes
  FROM order_versions v LEFT JOIN edited s ON v.order_id = s.order_id
)
SELECT order_id, order_date, ship_date, ship_mode, city, is_current AND NOT closes AS is_current,
  start_date, if(closes, TIMESTAMPTZ '2019-09-08 07:00:00+00', end_date) AS end_date
FROM judged
UNION ALL
SELECT *, true, TIMESTAMPTZ '2019-09-08 07:00:00+00', TIMESTAMPTZ '2020-12-31 00:00:00+00'
FROM edited
WHERE order_id NOT IN (SELECT order_id FROM judged WHERE is_current AND NOT closes)
