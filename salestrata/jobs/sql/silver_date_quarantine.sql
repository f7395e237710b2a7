SELECT row_id, order_id, file_path AS source_file, column_name, raw_value,
  if(regexp_full_match(raw_value, '\d\d/\d\d/\d{4}'), 'impossible_date', 'wrong_format') AS reason
FROM (
  SELECT *, 'order_date' AS column_name, order_text AS raw_value
  FROM typed_lines WHERE order_date IS NULL
  UNION ALL
  SELECT *, 'ship_date', ship_text FROM typed_lines WHERE ship_date IS NULL
)
WHERE raw_value IS NOT NULL
