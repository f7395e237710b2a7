SELECT *, year(order_date)::INT AS partition_year, month(order_date)::INT AS partition_month
FROM updated_lines
