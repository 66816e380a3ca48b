WITH g AS (
    SELECT CASE WHEN customer_id = 'Unknown' THEN 'Anonymous' ELSE 'CustomerIDs' END AS loyalty_type, sum(sale_amount) AS s
    FROM enriched_lines WHERE customer_type = 'Retail' GROUP BY 1
)
SELECT loyalty_type, CAST(s AS DECIMAL(18,2)) AS sales,
       CAST(s AS DOUBLE) / NULLIF(CAST((SELECT sum(s) FROM g) AS DOUBLE), 0) AS pct_of_sales
FROM g
