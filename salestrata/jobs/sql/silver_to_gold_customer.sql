SELECT customer_id, string_split(customer_name, ' ')[1] AS customer_first_name,
  coalesce(array_to_string(string_split(customer_name, ' ')[2:], ' '), '') AS customer_last_name,
  segment AS customer_segment, * EXCLUDE (customer_id, customer_name, segment),
  TIMESTAMPTZ '2019-09-01 07:00:00+00' AS execution_datetime
FROM customer_activity
