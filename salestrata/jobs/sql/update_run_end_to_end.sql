WITH final_orders AS (
  SELECT order_id, order_date, ship_date, ship_mode, city,
    count(*) OVER (PARTITION BY order_id) AS silver_lines
  FROM updated_lines
  WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST, city NULLS FIRST
  ) = 1
), first_versions AS (
  SELECT o.*, silver_lines,
    o.ship_date IS NOT DISTINCT FROM f.ship_date AND o.ship_mode IS NOT DISTINCT FROM f.ship_mode
      AND o.city IS NOT DISTINCT FROM f.city AS is_current
  FROM order_source o JOIN final_orders f USING (order_id)
)
SELECT order_id, order_date, ship_date, ship_mode, city, is_current,
  TIMESTAMPTZ '2019-09-01 07:00:00+00' AS start_date,
  if(is_current, TIMESTAMPTZ '2020-12-31 00:00:00+00', TIMESTAMPTZ '2019-09-08 07:00:00+00')
    AS end_date,
  silver_lines
FROM first_versions
UNION ALL
SELECT order_id, order_date, ship_date, ship_mode, city, true,
  TIMESTAMPTZ '2019-09-08 07:00:00+00', TIMESTAMPTZ '2020-12-31 00:00:00+00', silver_lines
FROM final_orders
WHERE order_id NOT IN (SELECT order_id FROM first_versions WHERE is_current)
