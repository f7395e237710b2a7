SELECT *,
  CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}') AND order_date NOT LIKE '%0000'
       THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_day
FROM landing_records
