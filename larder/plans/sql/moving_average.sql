WITH m AS (SELECT transaction_month, sales FROM monthly WHERE transaction_month IS NOT NULL)
SELECT transaction_month, sales,
       avg(CAST(sales AS DOUBLE)) OVER (ORDER BY transaction_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg FROM m
