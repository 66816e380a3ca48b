WITH latest AS (SELECT max(order_date) AS d FROM enriched_lines),
c AS (
    SELECT customer_id, CAST(datediff('day', max(order_date), (SELECT d FROM latest)) AS INTEGER) AS recency_days,
           count(DISTINCT order_id) AS frequency, CAST(sum(sale_amount) AS DECIMAL(18,2)) AS monetary
    FROM enriched_lines WHERE customer_id <> 'Unknown'
    GROUP BY customer_id HAVING max(order_date) IS NOT NULL
), r AS (
    SELECT *, rank() OVER (ORDER BY recency_days) AS rr, rank() OVER (ORDER BY frequency) AS rf,
           rank() OVER (ORDER BY monetary) AS rm, count(*) OVER () AS n
    FROM c
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(6 - (1 + (5 * (rr - 1)) // n) AS INTEGER) AS r_score,
       CAST(1 + (5 * (rf - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (rm - 1)) // n AS INTEGER) AS m_score
FROM r
