WITH g AS (
    SELECT product_name, subcategory, category, sum(sale_amount) AS s, sum(pounds_sold) AS p
    FROM enriched_lines GROUP BY product_name, subcategory, category
), t AS (
    SELECT CAST(sum(s) AS DOUBLE) AS all_s, CAST(sum(p) AS DOUBLE) AS all_p FROM g
)
SELECT product_name, subcategory, category, CAST(s AS DECIMAL(18,2)) AS total_sales,
       CAST(s AS DOUBLE) / NULLIF(all_s, 0) AS pct_of_total,
       CAST(p AS DECIMAL(20,4)) AS pounds_sold, CAST(p AS DOUBLE) / NULLIF(all_p, 0) AS pct_of_total_pounds
FROM g, t
WHERE product_name IS NOT NULL
ORDER BY s DESC, product_name ASC NULLS FIRST, subcategory ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT 20
