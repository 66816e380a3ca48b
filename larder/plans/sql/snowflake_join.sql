SELECT l.line_id, l.product_id, p.product_name, s.subcategory, c.category, l.sale_amount
FROM wh_lines l
JOIN product_dim p ON l.product_id = p.product_id
JOIN final_subcategories s ON p.subcategory_id = s.subcategory_id
LEFT JOIN final_categories c ON s.category_id = c.category_id
