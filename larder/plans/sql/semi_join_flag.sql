SELECT product_id, subcategory_id,
       COALESCE(subcategory_id IN (SELECT subcategory_id FROM subcategories WHERE category_id = 8), false) AS in_local_category
FROM product_dim
