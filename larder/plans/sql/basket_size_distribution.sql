WITH o AS (
    SELECT order_id, customer_type, CAST(count(*) AS INTEGER) AS basket_lines, sum(sale_amount) AS s
    FROM enriched_lines GROUP BY order_id, customer_type
)
SELECT customer_type, basket_lines, count(*) AS orders, CAST(sum(s) AS DECIMAL(18,2)) AS sales
FROM o GROUP BY customer_type, basket_lines
