SELECT customer_id, product_id, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS spend
FROM enriched_lines WHERE customer_id <> 'Unknown'
GROUP BY customer_id, product_id HAVING sum(sale_amount) > 75
