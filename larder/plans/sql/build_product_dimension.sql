SELECT * FROM product_dim
