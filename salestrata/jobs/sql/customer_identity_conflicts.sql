SELECT customer_id, customer_name, segment, country, count(*) AS line_count,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  row_number() OVER (
    PARTITION BY customer_id
    ORDER BY max(order_date) DESC NULLS LAST, count(*) DESC, customer_name NULLS FIRST,
      segment NULLS FIRST, country NULLS FIRST
  ) = 1 AS is_latest
FROM typed_lines
WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_name, segment, country
QUALIFY count(*) OVER (PARTITION BY customer_id) > 1
