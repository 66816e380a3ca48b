SELECT order_id, dayname(order_date) AS day_name, CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_number FROM wh_orders
