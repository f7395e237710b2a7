WITH months AS (
  SELECT o.city, date_trunc('month', l.order_date)::DATE AS order_month, count(*) AS line_count,
    sum(if(abs(sales_amount) < 1e15, sales_amount, 0)::VARCHAR::DECIMAL(28, 2))::DECIMAL(28, 2)
      AS revenue
  FROM typed_lines l LEFT JOIN current_orders o USING (order_id)
  WHERE l.order_date IS NOT NULL
  GROUP BY ALL
)
SELECT m.*, p.revenue AS revenue_year_before
FROM months m
  LEFT JOIN months p
    ON p.city IS NOT DISTINCT FROM m.city AND p.order_month = m.order_month - INTERVAL 12 MONTH
