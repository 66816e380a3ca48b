WITH g AS (
    SELECT product_id, sum(sale_amount) AS sales FROM enriched_lines GROUP BY product_id
), r AS (
    SELECT product_id, sales,
           row_number() OVER (ORDER BY sales DESC, product_id ASC) AS sales_rank,
           sum(sales) OVER (ORDER BY sales DESC, product_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(sales) OVER () AS total
    FROM g
)
SELECT product_id, CAST(sales AS DECIMAL(18,2)) AS sales, CAST(sales_rank AS INTEGER) AS sales_rank,
       CAST(cum AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS cum_share,
       CASE WHEN (cum - sales) < 0.8 * total THEN 'A' WHEN (cum - sales) < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r
