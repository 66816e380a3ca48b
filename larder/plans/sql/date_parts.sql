SELECT order_id, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(month(order_date) AS INTEGER) AS month, CAST(day(order_date) AS INTEGER) AS day
FROM wh_orders
