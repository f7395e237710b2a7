SELECT order_id, order_date, ship_date, ship_mode, city, is_current, start_date, end_date
FROM order_history
WHERE order_id IS NOT NULL
