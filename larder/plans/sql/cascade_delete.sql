SELECT line_id, order_id, product_id FROM wh_lines
