WITH yearly AS (
    SELECT year(order_date) AS y, customer_id AS c, CAST(sum(sale_amount) AS DOUBLE) AS s, count(DISTINCT order_id) AS n
    FROM enriched_lines WHERE order_date IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT coalesce(a.y, b.y + 1) AS y, coalesce(a.c, b.c) AS c, a.s, a.n, b.s AS s0, b.n AS n0
    FROM yearly a FULL JOIN yearly b ON a.y = b.y + 1 AND a.c = b.c
), years AS (
    SELECT DISTINCT a.y FROM yearly a JOIN yearly b ON a.y = b.y + 1
), parts AS (
    SELECT y, 'lost' AS driver, -s0 AS change, 1 AS members FROM pairs WHERE c <> 'Unknown' AND n IS NULL
    UNION ALL SELECT y, 'gained', s, 1 FROM pairs WHERE c <> 'Unknown' AND n0 IS NULL
    UNION ALL SELECT y, 'visits', (n - n0) * (s0 / n0), 1 FROM pairs WHERE c <> 'Unknown' AND n > 0 AND n0 > 0
    UNION ALL SELECT y, 'order_value', n * (s / n - s0 / n0), 1 FROM pairs WHERE c <> 'Unknown' AND n > 0 AND n0 > 0
    UNION ALL SELECT y, 'anonymous', coalesce(s, 0) - coalesce(s0, 0), 0 FROM pairs WHERE c = 'Unknown'
)
SELECT CAST(years.y AS INTEGER) AS year, d.driver, coalesce(sum(change), 0) AS change, CAST(coalesce(sum(members), 0) AS BIGINT) AS customers
FROM years CROSS JOIN (VALUES ('lost'), ('gained'), ('visits'), ('order_value'), ('anonymous')) AS d(driver)
LEFT JOIN parts ON parts.y = years.y AND parts.driver = d.driver
GROUP BY years.y, d.driver
