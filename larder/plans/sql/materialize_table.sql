SELECT DISTINCT customer_id FROM order_headers
