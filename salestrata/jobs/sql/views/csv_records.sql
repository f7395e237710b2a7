SELECT file_name, line_no, line_text, [nullif(field, '') FOR field IN fields] AS fields
FROM csv_rows
WHERE NOT is_header
