SELECT customer_id, customer_type FROM customer_dim
