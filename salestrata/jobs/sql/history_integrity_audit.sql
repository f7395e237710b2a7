WITH ordered AS (
  SELECT *, end_date > start_date AS lasts,
    max(end_date) OVER (
      PARTITION BY order_id, end_date > start_date ORDER BY start_date, end_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
  FROM order_versions
)
SELECT order_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
  count(*) - count(DISTINCT (order_date, ship_date, ship_mode, city, is_current, start_date, end_date))
    AS repeated_count,
  count(*) FILTER (NOT lasts) AS empty_count,
  count(*) FILTER (is_current <> (end_date = TIMESTAMPTZ '2020-12-31 00:00:00+00')) AS bad_end_count,
  count(*) FILTER (lasts AND start_date < reach) AS overlap_count,
  count(*) FILTER (lasts AND start_date > reach) AS gap_count
FROM ordered
GROUP BY order_id
HAVING current_count <> 1
  OR repeated_count + empty_count + bad_end_count + overlap_count + gap_count > 0
