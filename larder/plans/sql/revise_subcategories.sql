SELECT subcategory_id, subcategory, category_id FROM revised_subcategories
