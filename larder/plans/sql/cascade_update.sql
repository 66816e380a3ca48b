SELECT product_id, subcategory_id FROM product_dim
