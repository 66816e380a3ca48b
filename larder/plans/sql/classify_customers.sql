SELECT f.customer_id,
       CASE WHEN w.customer_id IS NOT NULL THEN 'Wholesale' ELSE 'Retail' END AS customer_type
FROM first_dates f LEFT JOIN wholesale_customers w ON f.customer_id = w.customer_id
