UNPIVOT (SELECT * EXCLUDE (row_id, sales_amount, file_path, execution_datetime) FROM bronze_lines)
ON COLUMNS(*) INTO NAME column_name VALUE cell
