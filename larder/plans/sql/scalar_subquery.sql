WITH g AS (SELECT customer_type, sum(sale_amount) AS s FROM enriched_lines GROUP BY customer_type)
SELECT customer_type, CAST(s AS DECIMAL(18,2)) AS sales, CAST(s AS DOUBLE) / NULLIF(CAST((SELECT sum(s) FROM g) AS DOUBLE), 0) AS share
FROM g
