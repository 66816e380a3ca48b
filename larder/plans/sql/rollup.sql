SELECT category, false AS is_total, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales FROM enriched_lines GROUP BY category
UNION ALL
SELECT NULL, true, CAST(sum(sale_amount) AS DECIMAL(18,2)) FROM enriched_lines
