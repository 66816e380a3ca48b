SELECT line_id, sale_amount, product_id, pounds_sold FROM enriched_lines WHERE pricing_type = 'PerPound'
