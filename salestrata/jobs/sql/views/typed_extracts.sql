SELECT * REPLACE (
  CASE WHEN regexp_full_match(order_date, '\d\d/\d\d/\d{4}') AND order_date NOT LIKE '%0000'
       THEN try_strptime(order_date, '%d/%m/%Y')::DATE END AS order_date,
  CASE WHEN regexp_full_match(ship_date, '\d\d/\d\d/\d{4}') AND ship_date NOT LIKE '%0000'
       THEN try_strptime(ship_date, '%d/%m/%Y')::DATE END AS ship_date
), to_timestamp(epoch(extract_date) + 7 * 3600) AS run_at
FROM daily_extracts
