WITH latest AS (SELECT max(order_date) AS d FROM enriched_lines)
SELECT customer_id, any_value(customer_type) AS customer_type, max(order_date) AS last_order_date,
       CAST(datediff('day', max(order_date), (SELECT d FROM latest)) AS INTEGER) AS days_since_last_order,
       count(DISTINCT order_id) AS order_count, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS revenue
FROM enriched_lines WHERE customer_id <> 'Unknown'
GROUP BY customer_id
HAVING max(order_date) IS NOT NULL AND datediff('day', max(order_date), (SELECT d FROM latest)) > 90
