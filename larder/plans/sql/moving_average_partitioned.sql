WITH g AS (
    SELECT location_id, last_day(order_date) AS month, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales
    FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY location_id, last_day(order_date)
)
SELECT location_id, month, sales,
       avg(CAST(sales AS DOUBLE)) OVER (PARTITION BY location_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg
FROM g
