WITH m AS (
    SELECT transaction_month, sales, avg_daily_sales,
           lag(sales, 1) OVER w AS s1, lag(sales, 12) OVER w AS s12,
           lag(avg_daily_sales, 1) OVER w AS a1, lag(avg_daily_sales, 12) OVER w AS a12
    FROM monthly WHERE transaction_month IS NOT NULL
    WINDOW w AS (ORDER BY transaction_month)
), c AS (
    SELECT *, CAST(sales * 100 AS BIGINT) AS sc, CAST(s1 * 100 AS BIGINT) AS s1c, CAST(s12 * 100 AS BIGINT) AS s12c,
           CAST(avg_daily_sales * 100 AS BIGINT) AS ac, CAST(a1 * 100 AS BIGINT) AS a1c, CAST(a12 * 100 AS BIGINT) AS a12c
    FROM m
)
SELECT transaction_month, sales,
       CASE WHEN s1c <> 0 THEN sign(sc - s1c) * sign(s1c) * ((abs(sc - s1c) * 20000 + abs(s1c)) // (2 * abs(s1c))) / 10000.0 END AS sales_pct_chg_mom,
       CASE WHEN s12c <> 0 THEN sign(sc - s12c) * sign(s12c) * ((abs(sc - s12c) * 20000 + abs(s12c)) // (2 * abs(s12c))) / 10000.0 END AS sales_pct_chg_yoy,
       avg_daily_sales,
       CASE WHEN a1c <> 0 THEN sign(ac - a1c) * sign(a1c) * ((abs(ac - a1c) * 20000 + abs(a1c)) // (2 * abs(a1c))) / 10000.0 END AS avg_daily_pct_chg_mom,
       CASE WHEN a12c <> 0 THEN sign(ac - a12c) * sign(a12c) * ((abs(ac - a12c) * 20000 + abs(a12c)) // (2 * abs(a12c))) / 10000.0 END AS avg_daily_pct_chg_yoy
FROM c
