WITH g AS (
    SELECT location_id, category, sum(sale_amount) AS s FROM enriched_lines GROUP BY location_id, category
)
SELECT location_id, category, CAST(s AS DECIMAL(18,2)) AS sales,
       CAST(s AS DOUBLE) / NULLIF(CAST(sum(s) OVER (PARTITION BY location_id) AS DOUBLE), 0) AS share_of_site
FROM g
