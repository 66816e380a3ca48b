SELECT l.line_id, l.sale_amount, e.pounds_sold FROM wh_lines l LEFT JOIN enriched_lines e ON l.line_id = e.line_id
