WITH winners AS (
  SELECT * FROM order_versions
  QUALIFY row_number() OVER (
    PARTITION BY order_id, start_date
    ORDER BY is_current DESC, end_date DESC, order_date DESC NULLS LAST, ship_date DESC NULLS LAST,
      ship_mode DESC NULLS LAST, city DESC NULLS LAST
  ) = 1
), mended AS (
  SELECT * REPLACE (
    is_current AND lead(start_date) OVER w IS NULL AS is_current,
    least(if(is_current, TIMESTAMPTZ '2020-12-31 00:00:00+00', end_date), lead(start_date) OVER w)
      AS end_date
  )
  FROM winners
  WINDOW w AS (PARTITION BY order_id ORDER BY start_date)
)
SELECT * FROM mended WHERE end_date > start_date
