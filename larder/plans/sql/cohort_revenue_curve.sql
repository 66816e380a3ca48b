WITH sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM customer_dim
    WHERE customer_id <> 'Unknown' AND cohort_month IS NOT NULL GROUP BY cohort_month
), cohort_monthly AS (
    SELECT cohort_month,
           CAST((year(order_date) * 12 + month(order_date)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS months_since,
           sum(sale_amount) AS revenue
    FROM enriched_lines
    WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL AND cohort_month IS NOT NULL
    GROUP BY 1, 2
), curve AS (
    SELECT *, sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue FROM cohort_monthly
)
SELECT c.cohort_month, c.months_since, s.cohort_size, CAST(c.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(c.cumulative_revenue AS DECIMAL(18,2)) AS cumulative_revenue,
       CAST(c.cumulative_revenue AS DOUBLE) / s.cohort_size AS cumulative_revenue_per_customer
FROM curve c LEFT JOIN sizes s ON c.cohort_month = s.cohort_month
