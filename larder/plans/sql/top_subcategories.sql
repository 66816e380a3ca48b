WITH g AS (
    SELECT subcategory, category, sum(sale_amount) AS s, sum(pounds_sold) AS p FROM enriched_lines GROUP BY subcategory, category
), t AS (
    SELECT CAST(sum(s) AS DOUBLE) AS all_s, CAST(sum(p) AS DOUBLE) AS all_p FROM g
)
SELECT subcategory, category, CAST(s AS DECIMAL(18,2)) AS total_sales, CAST(s AS DOUBLE) / NULLIF(all_s, 0) AS pct_total_sales,
       CAST(p AS DECIMAL(20,4)) AS pounds_sold, CAST(p AS DOUBLE) / NULLIF(all_p, 0) AS pct_total_pounds
FROM g, t
WHERE subcategory IS NOT NULL AND category IS NOT NULL
ORDER BY s DESC, subcategory ASC, category ASC
LIMIT 10
