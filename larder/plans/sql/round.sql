SELECT product_id, price_each, CAST(round(CAST(price_each AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS price_cents FROM products
