SELECT order_id, last_day(order_date) AS month_end, CAST(dayofmonth(last_day(order_date)) AS INTEGER) AS days_in_month
FROM wh_orders
