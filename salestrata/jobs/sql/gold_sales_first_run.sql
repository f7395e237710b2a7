SELECT *, true AS is_current, TIMESTAMPTZ '2019-09-01 07:00:00+00' AS start_date,
  TIMESTAMPTZ '2020-12-31 00:00:00+00' AS end_date, start_date AS execution_datetime
FROM order_source
