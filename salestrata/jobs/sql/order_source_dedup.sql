SELECT s.*, count(*) AS line_count,
  count(DISTINCT (l.order_date, l.ship_date, l.ship_mode, l.city)) AS variant_count
FROM order_source s JOIN typed_lines l ON s.order_id = l.order_id
GROUP BY ALL
