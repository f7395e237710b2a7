SELECT order_id, order_date, ship_date, ship_mode, city, is_current AND NOT changed AS is_current,
  start_date, if(changed, TIMESTAMPTZ '2019-09-01 07:00:00+00', end_date) AS end_date
FROM judged_versions
WHERE NOT missing
UNION ALL
SELECT * FROM opened_versions
