SELECT last_day(order_date) AS month, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
       CAST(COALESCE(sum(sale_amount) FILTER (WHERE local_product), 0) AS DECIMAL(18,2)) AS local_sales,
       CAST(COALESCE(sum(sale_amount) FILTER (WHERE local_product), 0) AS DOUBLE) / NULLIF(CAST(sum(sale_amount) AS DOUBLE), 0) AS local_share
FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY last_day(order_date)
