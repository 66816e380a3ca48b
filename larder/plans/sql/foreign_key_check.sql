SELECT 'subcategories' AS child_table, 'category_id' AS child_column, category_id AS key_value, count(*) AS child_rows
FROM subcategories WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY category_id
UNION ALL
SELECT 'products', 'subcategory_id', subcategory_id, count(*)
FROM products WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM subcategories WHERE subcategory_id IS NOT NULL)
GROUP BY subcategory_id
UNION ALL
SELECT 'order_lines', 'product_id', product_id, count(*)
FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'order_lines', 'order_id', order_id, count(*)
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
GROUP BY order_id
