WITH dated AS (
  SELECT *, make_timestamp(epoch_us(start_date))::DATE AS start_day,
    make_timestamp(epoch_us(end_date))::DATE AS end_day
  FROM order_versions
), run_days AS (
  SELECT start_day AS run_day FROM dated UNION SELECT end_day FROM dated WHERE NOT is_current
), debuts AS (
  SELECT min(start_day) AS debut FROM dated GROUP BY order_id
)
SELECT run_day,
  (SELECT count(*) FROM dated WHERE start_day = run_day) AS opened_count,
  (SELECT count(*) FROM debuts WHERE debut = run_day) AS new_order_count,
  (SELECT count(*) FROM dated WHERE end_day = run_day AND NOT is_current) AS closed_count,
  (SELECT count(*) FROM dated WHERE start_day <= run_day AND end_day > run_day) AS valid_count
FROM run_days
