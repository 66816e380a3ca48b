WITH m AS (SELECT transaction_month, sales FROM monthly WHERE transaction_month IS NOT NULL)
SELECT transaction_month, sales, lag(sales, 12) OVER (ORDER BY transaction_month) AS sales_12_back FROM m
