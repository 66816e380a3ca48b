WITH sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM customer_dim
    WHERE customer_id <> 'Unknown' AND cohort_month IS NOT NULL GROUP BY cohort_month
), active AS (
    SELECT cohort_month,
           CAST((year(order_date) * 12 + month(order_date)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM enriched_lines
    WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL AND cohort_month IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM active a LEFT JOIN sizes s ON a.cohort_month = s.cohort_month
