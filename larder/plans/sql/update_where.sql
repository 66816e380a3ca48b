SELECT subcategory_id, subcategory, CASE WHEN subcategory_id IN (30, 59) THEN 8 ELSE category_id END AS category_id
FROM subcategories
