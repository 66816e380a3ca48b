SELECT transaction_month, sales AS monthly_sales, avg_daily_sales
FROM monthly WHERE transaction_month IS NOT NULL
ORDER BY sales DESC, transaction_month ASC LIMIT 5
