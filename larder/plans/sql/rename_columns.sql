SELECT line_id, order_id, product_id, quantity, product_price AS line_price_each, total_price AS sale_amount,
       cost, tax, discount_each FROM order_lines
