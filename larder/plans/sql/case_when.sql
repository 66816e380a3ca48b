SELECT line_id,
       CASE WHEN sale_amount < 0 THEN 'returned' WHEN sale_amount = 0 THEN 'free'
            WHEN sale_amount >= 25 THEN 'costly' ELSE 'usual' END AS price_band
FROM enriched_lines
