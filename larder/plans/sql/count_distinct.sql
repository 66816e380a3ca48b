SELECT location_id, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       count(DISTINCT product_id) AS products, count(DISTINCT line_id) AS lines
FROM enriched_lines GROUP BY location_id
