WITH m AS (SELECT transaction_month, sales FROM monthly WHERE transaction_month IS NOT NULL)
SELECT transaction_month, sales, lag(sales, 1) OVER (ORDER BY transaction_month) AS previous_sales FROM m
