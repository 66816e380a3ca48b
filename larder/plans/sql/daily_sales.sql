WITH g AS (
    SELECT order_date, count(DISTINCT order_id) AS orders, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
           CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds
    FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, orders, sales, pounds,
       avg(CAST(sales AS DOUBLE)) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sales_7_row_avg
FROM g
