SELECT customer_id,
  count(*) FILTER (order_date BETWEEN cutoff - INTERVAL 6 MONTH AND cutoff) AS recent_lines,
  bool_or(order_date > cutoff) AS reordered
FROM (SELECT *, max(order_date) OVER () - INTERVAL 6 MONTH AS cutoff FROM complete_lines)
GROUP BY customer_id
HAVING bool_or(order_date <= cutoff)
