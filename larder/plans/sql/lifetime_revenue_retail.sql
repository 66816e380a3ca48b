SELECT count(DISTINCT customer_id) AS unique_customer_count,
       CAST(sum(sale_amount) AS DECIMAL(18,2)) AS cumulative_revenue,
       CAST(sum(sale_amount) AS DOUBLE) / NULLIF(count(DISTINCT customer_id), 0) AS customer_revenue
FROM enriched_lines
WHERE customer_type = 'Retail' AND cohort_quarter IS NOT NULL AND customer_id <> 'Unknown'
  AND customer_id NOT IN ('90000001')
