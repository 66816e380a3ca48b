SELECT order_id, customer_id, order_date, order_time FROM std_orders
