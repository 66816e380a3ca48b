WITH habits AS (
    SELECT customer_id, product_id, count(DISTINCT order_date) AS purchase_days, max(order_date) AS last_purchase,
           min(order_date) AS first_purchase
    FROM enriched_lines
    WHERE customer_id <> 'Unknown' AND product_id <> 2000 AND order_date IS NOT NULL AND sale_amount > 0
    GROUP BY customer_id, product_id
    HAVING count(DISTINCT order_date) >= 3
), gaps AS (
    SELECT customer_id, product_id, purchase_days, last_purchase,
           datediff('day', first_purchase, last_purchase) / CAST(purchase_days - 1 AS DOUBLE) AS usual_gap_days,
           CAST(datediff('day', last_purchase, (SELECT max(order_date) FROM enriched_lines)) AS INTEGER) AS days_since_last
    FROM habits
)
SELECT * FROM gaps WHERE days_since_last BETWEEN usual_gap_days AND 2 * usual_gap_days
