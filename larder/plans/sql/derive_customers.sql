SELECT DISTINCT customer_id FROM std_orders WHERE customer_id IS NOT NULL
