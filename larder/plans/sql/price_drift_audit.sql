SELECT l.product_id, count(*) AS line_count,
       CAST(count(*) FILTER (WHERE p.price_each IS NOT NULL AND l.line_price_each <> p.price_each) AS BIGINT) AS drift_lines,
       min(l.line_price_each) AS min_line_price, max(l.line_price_each) AS max_line_price,
       any_value(p.price_each) AS catalogue_price
FROM wh_lines l LEFT JOIN product_dim p ON l.product_id = p.product_id
GROUP BY l.product_id
HAVING count(*) FILTER (WHERE p.price_each IS NOT NULL AND l.line_price_each <> p.price_each) > 0
