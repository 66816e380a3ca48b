SELECT cohort_quarter, count(DISTINCT customer_id) AS customers_in_cohort,
       CAST(sum(sale_amount) AS DECIMAL(18,2)) AS cohort_cumulative_revenue,
       CAST(sum(sale_amount) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS customer_revenue
FROM enriched_lines
WHERE customer_type = 'Wholesale' AND cohort_quarter IS NOT NULL AND customer_id <> 'Unknown'
GROUP BY cohort_quarter
