WITH g AS (
    SELECT last_day(order_date) AS month, CAST(sum(sale_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
    FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY last_day(order_date)
)
SELECT month, avg_order_value,
       avg(avg_order_value) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_three_mo_avg_aov
FROM g
