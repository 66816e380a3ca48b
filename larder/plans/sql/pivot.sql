SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(sum(sale_amount) FILTER (WHERE customer_type = 'Retail') AS DECIMAL(18,2)) AS retail_sales,
       CAST(sum(sale_amount) FILTER (WHERE customer_type = 'Wholesale') AS DECIMAL(18,2)) AS wholesale_sales
FROM enriched_lines GROUP BY year(order_date)
