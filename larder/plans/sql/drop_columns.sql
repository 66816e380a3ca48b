SELECT line_id, order_id, product_id, quantity, product_price, total_price, cost FROM order_lines
