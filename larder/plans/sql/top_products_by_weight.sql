WITH t AS (
    SELECT CAST(sum(pounds_sold) AS DOUBLE) AS all_p FROM enriched_lines
), g AS (
    SELECT product_id, any_value(subcategory) AS subcategory, any_value(category) AS category,
           any_value(product_name) AS product_name, sum(pounds_sold) AS p
    FROM enriched_lines
    WHERE pricing_type = 'PerPound' AND subcategory IS NOT NULL AND category IS NOT NULL
    GROUP BY product_id
)
SELECT subcategory, category, product_id, product_name, CAST(p AS DECIMAL(20,4)) AS pounds_sold,
       CAST(p AS DOUBLE) / NULLIF(all_p, 0) AS pct_of_total
FROM g, t
ORDER BY p DESC NULLS LAST, product_id ASC
LIMIT 20
