WITH lines AS (SELECT *, last_day(order_date) AS month FROM enriched_lines)
SELECT month, location_id, customer_type, category,
       grouping(month) = 1 AS all_months, grouping(location_id) = 1 AS all_locations,
       grouping(customer_type) = 1 AS all_customer_types, grouping(category) = 1 AS all_categories,
       CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales, CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds,
       count(DISTINCT order_id) AS orders, count(DISTINCT CASE WHEN customer_id <> 'Unknown' THEN customer_id END) AS members
FROM lines
GROUP BY CUBE (month, location_id, customer_type, category)
HAVING count(*) > 0
