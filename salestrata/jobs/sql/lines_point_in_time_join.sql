WITH numbered AS (
  SELECT *, row_number() OVER () AS line, to_timestamp(epoch(ship_date) + 12 * 3600) AS noon
  FROM typed_lines
)
SELECT l.row_id, l.order_id, l.ship_date, v.start_date AS version_start,
  v.ship_date AS known_ship_date, v.ship_mode AS known_ship_mode, v.city AS known_city
FROM numbered l
  LEFT JOIN order_versions v ON v.order_id = l.order_id AND start_date <= noon AND end_date > noon
QUALIFY row_number() OVER (
  PARTITION BY line
  ORDER BY start_date DESC, v.ship_date DESC NULLS LAST, v.ship_mode DESC NULLS LAST,
    v.city DESC NULLS LAST
) = 1
