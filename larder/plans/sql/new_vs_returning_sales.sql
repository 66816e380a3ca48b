WITH t AS (
    SELECT last_day(order_date) AS month, customer_id, cohort_month, sale_amount,
           customer_id <> 'Unknown' AND cohort_month = last_day(order_date) AS is_new,
           customer_id <> 'Unknown' AND cohort_month < last_day(order_date) AS is_returning,
           customer_id = 'Unknown' AS is_anon
    FROM enriched_lines WHERE order_date IS NOT NULL
), g AS (
    SELECT month,
           CAST(COALESCE(sum(sale_amount) FILTER (WHERE is_new), 0) AS DECIMAL(18,2)) AS new_sales,
           CAST(COALESCE(sum(sale_amount) FILTER (WHERE is_returning), 0) AS DECIMAL(18,2)) AS returning_sales,
           CAST(COALESCE(sum(sale_amount) FILTER (WHERE is_anon), 0) AS DECIMAL(18,2)) AS anonymous_sales,
           count(DISTINCT customer_id) FILTER (WHERE is_new) AS new_customers,
           count(DISTINCT customer_id) FILTER (WHERE is_returning) AS returning_customers
    FROM t GROUP BY month
)
SELECT month, new_sales, returning_sales, anonymous_sales,
       CAST(anonymous_sales AS DOUBLE) / NULLIF(CAST(new_sales + returning_sales + anonymous_sales AS DOUBLE), 0) AS anonymous_share,
       new_customers, returning_customers
FROM g
