SELECT row_id, count(*) AS line_count,
  concat_ws(',',
    if(count(DISTINCT [order_id]) > 1, 'order_id', NULL),
    if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
    if(count(DISTINCT [ship_date]) > 1, 'ship_date', NULL),
    if(count(DISTINCT [ship_mode]) > 1, 'ship_mode', NULL),
    if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
    if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
    if(count(DISTINCT [segment]) > 1, 'segment', NULL),
    if(count(DISTINCT [country]) > 1, 'country', NULL),
    if(count(DISTINCT [city]) > 1, 'city', NULL),
    if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL),
    if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
    if(count(DISTINCT [category]) > 1, 'category', NULL),
    if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
    if(count(DISTINCT [sales_amount]) > 1, 'sales_amount', NULL)
  ) AS differing_columns,
  min(file_path) AS first_file, max(file_path) AS last_file
FROM bronze_lines
WHERE row_id IS NOT NULL
GROUP BY row_id
HAVING differing_columns <> ''
