SELECT order_id, order_datetime FROM wh_orders
