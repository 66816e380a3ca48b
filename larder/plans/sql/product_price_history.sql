WITH counts AS (
    SELECT product_id, order_date, line_price_each AS price, count(*) AS n
    FROM enriched_lines
    WHERE order_date IS NOT NULL AND line_price_each IS NOT NULL AND product_id <> 2000
    GROUP BY ALL
), days AS (
    SELECT product_id, order_date, price, sum(n) OVER (PARTITION BY product_id, order_date) AS n
    FROM counts
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY counts.n DESC, price) = 1
), marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY order_date) AS changed FROM days
), periods AS (
    SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY product_id ORDER BY order_date) AS period FROM marked
), spans AS (
    SELECT product_id, min(order_date) AS valid_from, any_value(price) AS price, CAST(sum(n) AS BIGINT) AS line_count
    FROM periods GROUP BY product_id, period
)
SELECT product_id, valid_from, CAST(lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS DATE) AS valid_to,
       price, line_count
FROM spans
