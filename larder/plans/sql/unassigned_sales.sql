SELECT CAST(sum(sale_amount) AS DECIMAL(18,2)) AS unassigned_sales, count(*) AS line_count
FROM clean_lines WHERE product_id IS NULL HAVING count(*) > 0
