WITH g AS (
    SELECT category, last_day(order_date) AS transaction_month, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS total_sales
    FROM enriched_lines
    WHERE category IN ('Grocery', 'Body Care', 'Local Love') AND order_date IS NOT NULL
    GROUP BY category, last_day(order_date)
)
SELECT category, transaction_month, total_sales,
       avg(CAST(total_sales AS DOUBLE)) OVER (PARTITION BY category ORDER BY transaction_month
                                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_three_month_avg_sales
FROM g
