SELECT segment, country, count(DISTINCT order_id) AS order_count
FROM bronze_lines
WHERE order_id IS NOT NULL AND isfinite(sales_amount)
GROUP BY ALL
