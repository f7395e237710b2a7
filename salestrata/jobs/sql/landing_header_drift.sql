WITH declared AS (
  SELECT ['Row ID', 'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID',
    'Customer Name', 'Segment', 'Country', 'City', 'Postal Code', 'Product ID', 'Category',
    'Product Name', 'Sales Amount'] AS names, file_name, fields,
    unnest(range(1, greatest(len(fields), 15) + 1))::INT AS column_position
  FROM csv_rows
  WHERE is_header
)
SELECT file_name, column_position, names[column_position] AS declared_name,
  fields[column_position] AS found_name,
  CASE
    WHEN found_name IS NULL THEN 'missing'
    WHEN declared_name IS NULL THEN 'added'
    WHEN replace(lower(found_name), ' ', '') = replace(lower(declared_name), ' ', '')
      THEN 'respelled'
    WHEN list_contains(names, found_name) THEN 'moved'
    ELSE 'renamed'
  END AS drift
FROM declared
WHERE found_name IS DISTINCT FROM declared_name
