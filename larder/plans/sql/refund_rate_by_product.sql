SELECT product_id, max(product_name) AS product_name, count(*) AS lines,
       count(*) FILTER (WHERE sale_amount < 0) AS return_lines,
       CAST(COALESCE(sum(sale_amount) FILTER (WHERE sale_amount >= 0), 0) AS DECIMAL(18,2)) AS gross_sales,
       CAST(COALESCE(-sum(sale_amount) FILTER (WHERE sale_amount < 0), 0) AS DECIMAL(18,2)) AS returned_value,
       CAST(count(*) FILTER (WHERE sale_amount < 0) AS DOUBLE) / count(*) AS return_line_share,
       CAST(COALESCE(-sum(sale_amount) FILTER (WHERE sale_amount < 0), 0) AS DOUBLE)
         / NULLIF(CAST(COALESCE(sum(sale_amount) FILTER (WHERE sale_amount >= 0), 0) AS DOUBLE), 0) AS return_value_share
FROM enriched_lines GROUP BY product_id
