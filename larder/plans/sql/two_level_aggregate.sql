WITH d AS (
    SELECT order_date, sum(sale_amount) AS s, count(DISTINCT order_id) AS n FROM enriched_lines
    WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT last_day(order_date) AS month, count(*) AS trading_days,
       CAST(sum(s) AS DOUBLE) / count(*) AS mean_daily_sales, CAST(sum(n) AS DOUBLE) / count(*) AS mean_daily_orders
FROM d GROUP BY last_day(order_date)
