SELECT *
FROM order_versions
WHERE is_current
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY start_date DESC, order_date DESC NULLS LAST, ship_date DESC NULLS LAST,
    ship_mode DESC NULLS LAST, city DESC NULLS LAST
) = 1
