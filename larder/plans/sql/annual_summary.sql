SELECT CAST(year(order_date) AS INTEGER) AS year, false AS is_total,
       CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
       CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds_sold,
       count(DISTINCT order_id) AS transaction_count,
       count(DISTINCT customer_id) AS known_customer_count,
       count(DISTINCT product_id) AS unique_product_count,
       count(DISTINCT line_id) AS transaction_line_count,
       CAST(sum(sale_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0) AS avg_order_value
FROM enriched_lines
GROUP BY year(order_date)
UNION ALL
SELECT NULL, true,
       CAST(sum(sale_amount) AS DECIMAL(18,2)),
       CAST(sum(pounds_sold) AS DECIMAL(20,4)),
       count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_id), count(DISTINCT line_id),
       CAST(sum(sale_amount) AS DOUBLE) / NULLIF(count(DISTINCT order_id), 0)
FROM enriched_lines
