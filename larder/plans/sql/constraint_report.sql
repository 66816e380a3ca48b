WITH pk AS (
    SELECT 'pk_categories' AS constraint_name, category_id AS k FROM final_categories
    UNION ALL SELECT 'pk_subcategories', subcategory_id FROM final_subcategories
    UNION ALL SELECT 'pk_products', product_id FROM product_dim
    UNION ALL SELECT 'pk_orders', order_id FROM wh_orders
    UNION ALL SELECT 'pk_lines', line_id FROM wh_lines
    UNION ALL SELECT 'pk_locations', location_id FROM store_locations
), pk_counts AS (
    SELECT constraint_name, k, count(*) AS n FROM pk GROUP BY constraint_name, k
), cust_counts AS (
    SELECT customer_id, count(*) AS n FROM customer_dim GROUP BY customer_id
)
SELECT constraint_name, 'primary key' AS kind,
       CAST(COALESCE(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations
FROM pk_counts GROUP BY constraint_name
UNION ALL
SELECT 'pk_customers', 'primary key',
       CAST(COALESCE(sum(CASE WHEN customer_id IS NULL OR n > 1 THEN n END), 0) AS BIGINT) FROM cust_counts
UNION ALL
SELECT 'fk_subcategories_categories', 'foreign key', count(*) FROM final_subcategories
WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM final_categories)
UNION ALL
SELECT 'fk_products_subcategories', 'foreign key', count(*) FROM product_dim
WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM final_subcategories)
UNION ALL
SELECT 'fk_lines_products', 'foreign key', count(*) FROM wh_lines
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_dim)
UNION ALL
SELECT 'fk_lines_orders', 'foreign key', count(*) FROM wh_lines
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM wh_orders)
UNION ALL
SELECT 'fk_orders_customers', 'foreign key', count(*) FROM wh_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim)
UNION ALL
SELECT 'fk_orders_locations', 'foreign key', count(*) FROM wh_orders
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM store_locations)
