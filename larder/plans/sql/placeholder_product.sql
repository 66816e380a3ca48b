SELECT line_id, product_id FROM wh_lines
