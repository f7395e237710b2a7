SELECT order_id, ship_mode, (ship_date - order_date)::INT AS actual_days
FROM current_orders
WHERE ship_date >= order_date AND order_date >= DATE '2019-06-01'
