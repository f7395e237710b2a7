SELECT v.*, v.is_current AND s.order_id IS NULL AS missing,
  v.is_current AND s.order_id IS NOT NULL AND (
    v.ship_date IS DISTINCT FROM s.ship_date OR v.ship_mode IS DISTINCT FROM s.ship_mode
    OR v.city IS DISTINCT FROM s.city
  ) AS changed
FROM order_versions v LEFT JOIN order_source s ON v.order_id = s.order_id
