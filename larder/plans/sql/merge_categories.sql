SELECT subcategory_id, category_id FROM final_subcategories
