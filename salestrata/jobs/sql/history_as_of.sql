SELECT * EXCLUDE (is_current), count(*) OVER (PARTITION BY order_id) AS valid_count
FROM order_versions
WHERE start_date <= TIMESTAMPTZ '2019-03-01 07:00:00+00'
  AND end_date > TIMESTAMPTZ '2019-03-01 07:00:00+00'
QUALIFY row_number() OVER (
  PARTITION BY order_id
  ORDER BY start_date DESC, end_date DESC, order_date DESC NULLS LAST, ship_date DESC NULLS LAST,
    ship_mode DESC NULLS LAST, city DESC NULLS LAST
) = 1
