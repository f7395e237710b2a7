WITH calendar AS (
  SELECT DISTINCT busy + later::INT AS order_date
  FROM (SELECT DISTINCT order_date AS busy FROM typed_lines), generate_series(0, 56) AS days(later)
  WHERE busy + later::INT <= (SELECT max(order_date) FROM typed_lines)
), days AS (
  SELECT c.order_date, count(l.order_date) AS line_count
  FROM calendar c LEFT JOIN typed_lines l ON c.order_date = l.order_date
  GROUP BY ALL
), compared AS (
  SELECT d.order_date, d.line_count,
    if(count(e.line_count) >= 4, median(e.line_count), NULL) AS usual_count
  FROM days d LEFT JOIN days e
    ON e.order_date BETWEEN d.order_date - 56 AND d.order_date - 7
    AND dayofweek(e.order_date) = dayofweek(d.order_date)
  GROUP BY d.order_date, d.line_count
)
SELECT *,
  CASE WHEN line_count * 2 < usual_count THEN 'low' WHEN line_count > usual_count * 2 THEN 'high' END
    AS alert
FROM compared
