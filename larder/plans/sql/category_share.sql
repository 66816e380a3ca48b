WITH g AS (
    SELECT category, sum(sale_amount) AS s, sum(pounds_sold) AS p FROM enriched_lines GROUP BY category
), t AS (
    SELECT CAST(sum(s) AS DOUBLE) AS all_s, CAST(sum(p) AS DOUBLE) AS all_p FROM g
), rows AS (
    SELECT category, false AS is_total, s, p FROM g WHERE category IS NOT NULL
    UNION ALL
    SELECT NULL, true, (SELECT sum(s) FROM g WHERE category IS NOT NULL), (SELECT sum(p) FROM g WHERE category IS NOT NULL)
)
SELECT category, is_total, CAST(s AS DECIMAL(18,2)) AS total_sales,
       CAST(s AS DOUBLE) / NULLIF(all_s, 0) AS pct_of_total_sales,
       CAST(p AS DECIMAL(20,4)) AS pounds,
       CAST(p AS DOUBLE) / NULLIF(all_p, 0) AS pct_of_total_pounds
FROM rows, t
