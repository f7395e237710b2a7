SELECT * EXCLUDE (file_path, execution_datetime), min(file_path) AS source_file,
  count(*) AS copy_count, count(DISTINCT file_path) AS file_count
FROM bronze_lines
GROUP BY ALL
