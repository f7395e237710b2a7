WITH RECURSIVE signatures AS (
  SELECT DISTINCT customer_id, postal_code, replace(lower(customer_name), ' ', '') AS squeezed
  FROM bronze_lines
  WHERE customer_id IS NOT NULL AND postal_code <> '' AND squeezed <> ''
), links AS (
  SELECT DISTINCT x.customer_id AS a, y.customer_id AS b
  FROM signatures x JOIN signatures y USING (postal_code, squeezed)
), reachable(customer_id, other) AS (
  SELECT customer_id, customer_id FROM bronze_lines WHERE customer_id IS NOT NULL
  UNION
  SELECT customer_id, b FROM reachable JOIN links ON other = a
), accounts AS (
  SELECT customer_id AS other, count(*) AS line_count FROM bronze_lines GROUP BY ALL
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size,
  sum(line_count)::BIGINT AS cluster_lines
FROM reachable JOIN accounts USING (other)
GROUP BY ALL
