WITH pc AS (
    SELECT cohort_quarter, customer_id, count(DISTINCT order_id) AS n
    FROM enriched_lines WHERE customer_id <> 'Unknown' AND cohort_quarter IS NOT NULL
    GROUP BY 1, 2
)
SELECT cohort_quarter, count(*) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM pc GROUP BY cohort_quarter
