WITH g AS (
    SELECT customer_type, sum(sale_amount) AS s, count(DISTINCT order_id) AS n, count(DISTINCT customer_id) AS c
    FROM enriched_lines GROUP BY customer_type
)
SELECT customer_type, CAST(s AS DECIMAL(18,2)) AS sales,
       CAST(s AS DOUBLE) / NULLIF(CAST((SELECT sum(s) FROM g) AS DOUBLE), 0) AS pct_of_sales,
       n AS transaction_count, CAST(s AS DOUBLE) / NULLIF(n, 0) AS avg_order_value, c AS unique_customer_ids
FROM g
