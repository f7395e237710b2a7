WITH states AS (
  SELECT customer_id, customer_name, segment, country, run_at,
    [customer_name, segment, country] AS details
  FROM typed_extracts
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, run_at
    ORDER BY order_date DESC NULLS LAST, customer_name NULLS FIRST, segment NULLS FIRST,
      country NULLS FIRST
  ) = 1
), changes AS (
  SELECT * FROM states
  QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY customer_id ORDER BY run_at)
)
SELECT customer_id, customer_name, segment, country, lead(run_at) OVER w IS NULL AS is_current,
  run_at AS start_date, lead(run_at, 1, TIMESTAMPTZ '2020-12-31 00:00:00+00') OVER w AS end_date
FROM changes
WINDOW w AS (PARTITION BY customer_id ORDER BY run_at)
