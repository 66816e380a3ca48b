WITH b AS (
    SELECT DISTINCT order_id, category_id FROM enriched_lines WHERE product_id <> 2000 AND category_id IS NOT NULL
), n AS (
    SELECT count(DISTINCT order_id) AS n FROM enriched_lines
), c AS (
    SELECT category_id, count(*) AS baskets FROM b GROUP BY category_id
), p AS (
    SELECT x.category_id AS category_a, y.category_id AS category_b, count(*) AS pair_orders
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.category_id < y.category_id
    GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.category_a, p.category_b, p.pair_orders, CAST(p.pair_orders AS DOUBLE) / n.n AS support,
       CAST(p.pair_orders AS DOUBLE) / n.n * n.n * n.n / (ca.baskets * cb.baskets) AS lift
FROM p, n, c ca, c cb
WHERE ca.category_id = p.category_a AND cb.category_id = p.category_b
