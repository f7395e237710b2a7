WITH checked AS (
  SELECT file_path, [
    coalesce(replace(order_id, ' ', ''), '') = '',
    coalesce(replace(customer_id, ' ', ''), '') = '',
    order_date IS NULL,
    ship_text IS NOT NULL AND ship_date IS NULL,
    coalesce(ship_date < order_date, false),
    count(row_id) OVER (PARTITION BY row_id) > 1
  ] AS fails
  FROM typed_lines
)
SELECT file_path AS source_file, count(*) AS line_count,
  count(*) FILTER (fails[1]) AS no_order_id, count(*) FILTER (fails[2]) AS no_customer_id,
  count(*) FILTER (fails[3]) AS no_order_date, count(*) FILTER (fails[4]) AS bad_ship_date,
  count(*) FILTER (fails[5]) AS shipped_before_order, count(*) FILTER (fails[6]) AS repeated_row_id,
  count(*) FILTER (NOT list_contains(fails, true)) AS clean_count
FROM checked
GROUP BY ALL
