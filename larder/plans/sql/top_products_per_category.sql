WITH g AS (
    SELECT category, product_id, max(product_name) AS product_name, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales
    FROM enriched_lines WHERE category IS NOT NULL GROUP BY category, product_id
), r AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY sales DESC, product_id ASC) AS sales_rank FROM g
)
SELECT category, CAST(sales_rank AS INTEGER) AS sales_rank, product_id, product_name, sales FROM r WHERE sales_rank <= 5
