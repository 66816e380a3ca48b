SELECT order_id, order_date, location_id FROM wh_orders
WHERE order_date BETWEEN (SELECT min(opened_on) FROM store_locations WHERE location_id = 1)
                     AND (SELECT max(closed_on) FROM store_locations WHERE location_id = 1)
