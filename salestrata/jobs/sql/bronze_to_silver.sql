SELECT * EXCLUDE (file_path, execution_datetime, order_text, ship_text), file_path AS source_file,
  TIMESTAMPTZ '2019-09-01 07:00:00+00' AS execution_datetime,
  year(order_date)::INT AS partition_year, month(order_date)::INT AS partition_month,
  day(order_date)::INT AS partition_day
FROM typed_lines
