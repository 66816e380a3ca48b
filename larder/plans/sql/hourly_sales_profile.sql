WITH t AS (
    SELECT *, dayname(order_date) AS day_of_week FROM enriched_lines WHERE order_datetime IS NOT NULL
), d AS (
    SELECT day_of_week, count(DISTINCT order_date) AS trading_days FROM t GROUP BY day_of_week
), g AS (
    SELECT day_of_week, CAST(hour(order_datetime) AS INTEGER) AS hour, count(DISTINCT order_id) AS orders,
           CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales
    FROM t GROUP BY day_of_week, hour(order_datetime)
)
SELECT g.day_of_week, g.hour, g.orders, g.sales, d.trading_days,
       CAST(g.orders AS DOUBLE) / d.trading_days AS avg_orders_per_day
FROM g JOIN d ON g.day_of_week = d.day_of_week
