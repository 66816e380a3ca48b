WITH d AS (
    SELECT order_date, count(DISTINCT order_id) AS n, sum(sale_amount) AS s
    FROM enriched_lines WHERE customer_type = 'Retail' AND order_date IS NOT NULL GROUP BY order_date
), g AS (
    SELECT dayofweek(order_date) AS dow, dayname(order_date) AS day_of_week, sum(n) AS total_n, count(*) AS days, sum(s) AS s
    FROM d GROUP BY 1, 2
)
SELECT day_of_week, CAST(total_n AS BIGINT) AS total_transaction_count,
       CAST(total_n // days AS BIGINT) AS avg_daily_transactions,
       CAST(s AS DECIMAL(18,2)) AS total_sales, CAST(s AS DOUBLE) / days AS avg_daily_sales,
       CAST(s AS DOUBLE) / NULLIF(total_n, 0) AS avg_order_value
FROM g ORDER BY dow
