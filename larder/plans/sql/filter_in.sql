SELECT product_id, product_name, subcategory_id FROM product_dim
WHERE subcategory_id IN (SELECT subcategory_id FROM final_subcategories WHERE category_id IN (
    SELECT category_id FROM final_categories WHERE category IN ('Accessories', 'Containers', 'Events', 'Gift Card', 'Grab & Go')))
