SELECT product_id, product_name FROM products WHERE product_name ILIKE '%polka%'
