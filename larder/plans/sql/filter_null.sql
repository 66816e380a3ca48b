SELECT * FROM order_headers WHERE order_id IS NULL
