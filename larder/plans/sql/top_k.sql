SELECT product_id, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales FROM enriched_lines GROUP BY product_id
ORDER BY sum(sale_amount) DESC, product_id ASC LIMIT 10
