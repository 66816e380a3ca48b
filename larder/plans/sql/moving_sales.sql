SELECT transaction_month, sales AS total_sales,
       avg(CAST(sales AS DOUBLE)) OVER (ORDER BY transaction_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_three_month_avg_sales
FROM monthly WHERE transaction_month IS NOT NULL
