SELECT p.product_id, p.product_name, p.price_each, p.subcategory_id, s.subcategory, s.category_id, c.category
FROM products_with_placeholder p
JOIN revised_subcategories s ON p.subcategory_id = s.subcategory_id
JOIN categories c ON s.category_id = c.category_id
WHERE p.product_name ILIKE '%whls%'
ORDER BY p.subcategory_id, p.product_id
