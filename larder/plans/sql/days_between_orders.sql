WITH v AS (
    SELECT DISTINCT customer_id, order_date FROM enriched_lines
    WHERE customer_id <> 'Unknown' AND order_date IS NOT NULL
), g AS (
    SELECT customer_id, order_date, datediff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap FROM v
)
SELECT customer_id, count(*) AS visits,
       CAST(datediff('day', min(order_date), max(order_date)) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
