SELECT e.line_id, e.sale_amount, p.price_each, e.sale_amount / NULLIF(p.price_each, 0) AS units
FROM enriched_lines e LEFT JOIN product_dim p ON e.product_id = p.product_id
