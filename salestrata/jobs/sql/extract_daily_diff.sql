WITH days AS (
  SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_date,
    count(*) AS line_count
  FROM daily_extracts
  GROUP BY extract_date
), earlier AS (
  SELECT e.* REPLACE (d.extract_date AS extract_date)
  FROM daily_extracts e JOIN days d ON e.extract_date = d.previous_date
), differences AS (
  SELECT *, true AS gained FROM (FROM daily_extracts EXCEPT ALL FROM earlier)
  UNION ALL
  SELECT *, false FROM (FROM earlier EXCEPT ALL FROM daily_extracts)
), judged AS (
  SELECT *,
    EXISTS (FROM earlier e WHERE e.extract_date = x.extract_date AND e.order_id = x.order_id)
      AS was_there,
    EXISTS (FROM daily_extracts e WHERE e.extract_date = x.extract_date AND e.order_id = x.order_id)
      AS is_there
  FROM differences x
)
SELECT extract_date, previous_date, line_count,
  count(*) FILTER (gained) AS lines_added, count(*) FILTER (NOT gained) AS lines_removed,
  count(DISTINCT order_id) FILTER (NOT was_there) AS orders_added,
  count(DISTINCT order_id) FILTER (NOT is_there) AS orders_removed,
  count(DISTINCT order_id) FILTER (was_there AND is_there) AS orders_changed
FROM days LEFT JOIN judged USING (extract_date)
GROUP BY ALL
