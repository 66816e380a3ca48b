SELECT location_id, min(order_date) AS first_sale, max(order_date) AS last_sale FROM enriched_lines GROUP BY location_id
