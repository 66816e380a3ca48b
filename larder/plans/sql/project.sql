SELECT order_id, order_date, order_time, order_datetime AS combined_timestamp FROM wh_orders
