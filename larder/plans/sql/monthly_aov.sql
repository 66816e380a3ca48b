WITH g AS (
    SELECT last_day(order_date) AS month, count(DISTINCT order_id) AS order_count,
           CAST(sum(sale_amount) AS DECIMAL(18,2)) AS amount
    FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY last_day(order_date)
)
SELECT month, order_count, amount, CAST(amount AS DOUBLE) / NULLIF(order_count, 0) AS avg_order_value,
       avg(CAST(amount AS DOUBLE) / NULLIF(order_count, 0)) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
         AS moving_three_mo_avg_aov
FROM g
