SELECT line_id, CAST(round(CAST(product_price AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS product_price, CAST(round(CAST(total_price AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS total_price, CAST(round(CAST(cost AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS cost FROM order_lines
