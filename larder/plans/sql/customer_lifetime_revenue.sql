SELECT customer_id, any_value(customer_type) AS customer_type, any_value(cohort_quarter) AS cohort_quarter,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(sale_amount) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM enriched_lines WHERE customer_id <> 'Unknown'
GROUP BY customer_id
