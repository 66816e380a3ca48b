WITH b AS (
    SELECT DISTINCT order_id, product_id FROM enriched_lines WHERE product_id <> 2000
), n AS (
    SELECT count(DISTINCT order_id) AS n FROM enriched_lines
), c AS (
    SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id
), p AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS pair_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, p.pair_orders,
       CAST(p.pair_orders AS DOUBLE) / n.n AS support,
       CAST(p.pair_orders AS DOUBLE) / ca.baskets AS confidence_a_to_b,
       CAST(p.pair_orders AS DOUBLE) / cb.baskets AS confidence_b_to_a,
       CAST(p.pair_orders AS DOUBLE) / n.n * n.n * n.n / (ca.baskets * cb.baskets) AS lift
FROM p, n, c ca, c cb
WHERE ca.product_id = p.product_a AND cb.product_id = p.product_b
