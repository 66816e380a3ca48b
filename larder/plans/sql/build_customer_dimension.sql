SELECT customer_id, customer_type, cohort_month, cohort_quarter FROM customer_dim
