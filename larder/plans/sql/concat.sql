SELECT order_id, concat(CAST(year(order_date) AS VARCHAR), '-Q', CAST(quarter(order_date) AS VARCHAR)) AS label FROM wh_orders
