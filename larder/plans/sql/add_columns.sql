SELECT product_id, product_name, 'PerPound' AS pricing_type FROM products
