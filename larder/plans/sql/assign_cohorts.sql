SELECT customer_id, cohort_month, cohort_quarter FROM customer_dim
