SELECT l.line_id, l.order_id, o.order_date, o.customer_id, l.sale_amount
FROM wh_lines l JOIN wh_orders o ON l.order_id = o.order_id
