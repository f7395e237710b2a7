WITH editions AS (
  SELECT * EXCLUDE (file_path, execution_datetime), 1 AS edition FROM order_history
  UNION ALL
  SELECT *, 2 FROM merged_history
)
SELECT * EXCLUDE (edition), count(*) FILTER (edition = 1) AS copies_before,
  count(*) FILTER (edition = 2) AS copies_after, count(*) FILTER (edition = 1) AS copies_restored
FROM editions
GROUP BY ALL
HAVING copies_before <> copies_after
