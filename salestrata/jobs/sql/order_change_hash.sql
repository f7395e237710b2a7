SELECT *, sha256(concat_ws('||', ship_date::VARCHAR, ship_mode, city)) AS data_hash,
  sha256(array_to_string([
    coalesce(strlen(detail) || ':' || detail, '-')
    FOR detail IN [ship_date::VARCHAR, ship_mode, city]
  ], '')) AS safe_hash
FROM (
  SELECT 'source' AS side, order_id, ship_date, ship_mode, city FROM order_source
  UNION ALL
  SELECT 'target', order_id, ship_date, ship_mode, city FROM order_versions WHERE is_current
)
