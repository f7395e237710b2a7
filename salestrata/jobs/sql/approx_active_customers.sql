SELECT order_date AS as_of, count(*) AS line_count FROM complete_lines GROUP BY ALL
