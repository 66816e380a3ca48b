SELECT product_id, pricing_type FROM pricing
