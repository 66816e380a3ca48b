WITH g AS (
    SELECT category, sum(sale_amount) AS sales, sum(sale_amount) FILTER (WHERE cost IS NOT NULL) AS costed_sales, sum(cost) AS cost
    FROM enriched_lines GROUP BY category
)
SELECT category, CAST(sales AS DECIMAL(18,2)) AS sales, CAST(costed_sales AS DECIMAL(18,2)) AS costed_sales,
       CAST(cost AS DECIMAL(18,2)) AS cost, CAST(costed_sales - cost AS DECIMAL(18,2)) AS gross_margin,
       CAST(costed_sales - cost AS DOUBLE) / NULLIF(CAST(costed_sales AS DOUBLE), 0) AS margin_pct,
       CAST(costed_sales AS DOUBLE) / NULLIF(CAST(sales AS DOUBLE), 0) AS cost_coverage
FROM g
