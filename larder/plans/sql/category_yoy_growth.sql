WITH g AS (
    SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales
    FROM enriched_lines WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY category, year(order_date)
)
SELECT g.category, g.year, g.sales, p.sales AS prior_year_sales,
       CAST(g.sales AS DOUBLE) / NULLIF(CAST(p.sales AS DOUBLE), 0) - 1 AS yoy_growth
FROM g LEFT JOIN g p ON g.category = p.category AND g.year = p.year + 1
