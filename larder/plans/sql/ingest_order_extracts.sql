SELECT order_id, customer_id, order_date, order_time, order_datetime, location_id FROM wh_orders
