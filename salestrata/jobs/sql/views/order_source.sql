SELECT order_id, order_date, ship_date, ship_mode, city
FROM typed_lines
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST, city NULLS FIRST
) = 1
