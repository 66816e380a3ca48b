WITH dated AS (SELECT * FROM enriched_lines WHERE order_date IS NOT NULL),
d AS (SELECT customer_type, order_date, count(DISTINCT order_id) AS n FROM dated GROUP BY 1, 2)
SELECT a.customer_type, a.mean_line_amount, b.mean_daily_orders
FROM (SELECT customer_type, avg(CAST(sale_amount AS DOUBLE)) AS mean_line_amount FROM dated GROUP BY 1) a
JOIN (SELECT customer_type, CAST(sum(n) // count(*) AS BIGINT) AS mean_daily_orders FROM d GROUP BY 1) b
  ON a.customer_type = b.customer_type
