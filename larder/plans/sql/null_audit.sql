SELECT 'order_headers' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM order_headers
UNION ALL SELECT 'order_headers', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM order_headers
UNION ALL SELECT 'order_headers', 'order_time', count(*) FILTER (WHERE order_time IS NULL) FROM order_headers
UNION ALL SELECT 'order_lines', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM order_lines
UNION ALL SELECT 'order_lines', 'total_price', count(*) FILTER (WHERE total_price IS NULL) FROM order_lines
UNION ALL SELECT 'products', 'subcategory_id', count(*) FILTER (WHERE subcategory_id IS NULL) FROM products
UNION ALL SELECT 'products', 'price_each', count(*) FILTER (WHERE price_each IS NULL) FROM products
UNION ALL SELECT 'subcategories', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM subcategories
