SELECT order_id, customer_id FROM wh_orders
