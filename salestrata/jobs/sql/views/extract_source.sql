SELECT run_at, order_id, order_date, ship_date, ship_mode, city,
  [ship_date::VARCHAR, ship_mode, city] AS details
FROM typed_extracts
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY run_at, order_id
  ORDER BY order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST, city NULLS FIRST
) = 1
