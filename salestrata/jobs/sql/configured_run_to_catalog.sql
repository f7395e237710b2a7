SELECT 'bronze' AS layer, 'sales_bronze.order_lines' AS table_name, count(*) AS row_count,
  count(DISTINCT order_id) AS id_count
FROM landing_records
UNION ALL
SELECT 'silver', 'sales_silver.order_lines', count(*), count(DISTINCT order_id)
FROM landing_records
UNION ALL
SELECT 'gold_customer', 'sales_gold.customer_activity', count(*), count(DISTINCT customer_id)
FROM (SELECT DISTINCT customer_id, customer_name, segment, country FROM landing_records)
UNION ALL
SELECT 'gold_sales', 'sales_gold.order_history', count(DISTINCT order_id), count(DISTINCT order_id)
FROM landing_records
