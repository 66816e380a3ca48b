WITH k AS (
    SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS key_value FROM categories
    UNION ALL SELECT 'subcategories', CAST(subcategory_id AS VARCHAR) FROM subcategories
    UNION ALL SELECT 'products', CAST(product_id AS VARCHAR) FROM products
    UNION ALL SELECT 'store_locations', CAST(location_id AS VARCHAR) FROM store_locations
    UNION ALL SELECT 'order_headers', CAST(order_id AS VARCHAR) FROM order_headers
    UNION ALL SELECT 'order_lines', CAST(line_id AS VARCHAR) FROM order_lines
)
SELECT table_name, key_value, count(*) AS rows FROM k
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
