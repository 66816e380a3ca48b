SELECT category, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales FROM enriched_lines GROUP BY category
ORDER BY sum(sale_amount) DESC, category ASC NULLS FIRST
