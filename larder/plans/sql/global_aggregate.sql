SELECT count(*) AS lines, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales, CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds
FROM enriched_lines
