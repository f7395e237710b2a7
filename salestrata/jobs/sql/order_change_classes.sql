WITH held AS (
  SELECT order_id, count(*) FILTER (is_current) AS open_count,
    count(*) FILTER (NOT is_current) AS closed_count,
    bool_or(is_current AND NOT changed) AS confirmed
  FROM judged_versions
  GROUP BY ALL
)
SELECT order_id,
  CASE WHEN coalesce(open_count, 0) = 0 THEN 'new' WHEN s.order_id IS NULL THEN 'missing'
       WHEN confirmed THEN 'unchanged' ELSE 'changed' END AS change_class,
  coalesce(open_count, 0) AS current_rows, coalesce(closed_count, 0) AS closed_rows
FROM order_source s FULL JOIN held USING (order_id)
WHERE s.order_id IS NOT NULL OR open_count > 0
