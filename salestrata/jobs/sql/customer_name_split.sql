SELECT customer_name, string_split(customer_name, ' ')[1] AS customer_first_name,
  coalesce(array_to_string(string_split(customer_name, ' ')[2:], ' '), '') AS customer_last_name,
  len(string_split(customer_name, ' '))::INT AS token_count, count(*) AS line_count
FROM bronze_lines
GROUP BY customer_name
