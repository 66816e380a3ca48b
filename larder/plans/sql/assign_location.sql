SELECT order_id, location_id FROM wh_orders
