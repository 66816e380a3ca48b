WITH g AS (
    SELECT CAST(year(order_date) AS INTEGER) AS yr, CAST(quarter(order_date) AS INTEGER) AS qtr,
           CAST(sum(CASE WHEN customer_type = 'Retail' THEN sale_amount END) AS DECIMAL(18,2)) AS r,
           CAST(sum(CASE WHEN customer_type = 'Wholesale' THEN sale_amount END) AS DECIMAL(18,2)) AS w
    FROM enriched_lines GROUP BY year(order_date), quarter(order_date)
)
SELECT yr, qtr, r AS retail_sales, CAST(r AS DOUBLE) / NULLIF(CAST(r + w AS DOUBLE), 0) AS retail_pct,
       w AS wholesale_sales, CAST(w AS DOUBLE) / NULLIF(CAST(r + w AS DOUBLE), 0) AS wholesale_pct,
       CAST(r + w AS DECIMAL(18,2)) AS total_sales
FROM g
