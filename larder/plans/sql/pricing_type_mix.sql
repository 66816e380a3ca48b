SELECT last_day(order_date) AS month, pricing_type, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
       count(*) AS line_count, CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds
FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY last_day(order_date), pricing_type
