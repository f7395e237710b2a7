SELECT * EXCLUDE (file_path, execution_datetime, order_text, ship_text), NULL::BIGINT AS update_id
FROM typed_lines l
WHERE NOT EXISTS (SELECT 1 FROM line_updates u WHERE u.row_id = l.row_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, delivered_at)
FROM typed_updates
WHERE row_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
