SELECT 'stopped' AS stage, * EXCLUDE (file_path, execution_datetime) FROM order_history
UNION ALL
SELECT 'restarted', * FROM merged_history
