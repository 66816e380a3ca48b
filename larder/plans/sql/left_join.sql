SELECT o.location_id, o.order_id, s.sqft FROM wh_orders o LEFT JOIN store_locations s ON o.location_id = s.location_id
