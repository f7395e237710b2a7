WITH names AS (
  SELECT unnest(['order_id', 'order_date', 'ship_date', 'ship_mode', 'customer_id', 'customer_name',
    'segment', 'country', 'city', 'postal_code', 'product_id', 'category', 'product_name'])
    AS column_name
)
SELECT column_name, (SELECT count(*) FROM bronze_lines) - count(cell) AS null_count,
  count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_count,
  min(length(cell))::INT AS min_length, max(length(cell))::INT AS max_length
FROM names LEFT JOIN text_cells USING (column_name)
GROUP BY column_name
