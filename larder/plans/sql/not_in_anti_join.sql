SELECT order_id FROM order_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
