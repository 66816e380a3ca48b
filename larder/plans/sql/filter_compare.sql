SELECT * FROM wh_orders WHERE order_date <= DATE '2021-09-19' AND customer_id <> 'Unknown'
