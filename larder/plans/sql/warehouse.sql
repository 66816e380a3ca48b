-- Reference statement of the warehouse build, written independently of the
-- DataFrame code as DuckDB SQL over the raw extracts. It is a list of named
-- subqueries; report statements in this folder read ``enriched_lines`` and
-- the other names defined here. Money uses decimal(8,2) rounded half away
-- from zero; pounds are computed with exact integer arithmetic.
header_versions AS (
    SELECT order_id,
           NULLIF(regexp_replace(customer_id, '^\s+|\s+$', '', 'g'), '') AS customer_id,
           order_date, order_time, payment_type, station, synced_at
    FROM order_headers
    WHERE order_id IS NOT NULL
),
latest_versions AS (
    SELECT DISTINCT v.*
    FROM header_versions v
    JOIN (SELECT order_id, max(synced_at) AS latest FROM header_versions GROUP BY order_id) m
      ON v.order_id = m.order_id AND v.synced_at = m.latest
),
std_orders AS (
    SELECT order_id,
           any_value(customer_id) AS customer_id,
           any_value(order_date) AS order_date,
           any_value(order_time) AS order_time
    FROM latest_versions
    GROUP BY order_id
    HAVING count(*) = 1
),
std_lines AS (
    SELECT DISTINCT line_id, order_id, product_id, quantity,
           CAST(round(CAST(product_price AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS line_price_each,
           CAST(round(CAST(total_price AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS sale_amount,
           CAST(round(CAST(cost AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS cost
    FROM order_lines
    WHERE order_id IS NOT NULL
),
kept_lines AS (
    SELECT * FROM std_lines WHERE order_id IN (SELECT order_id FROM std_orders)
),
clean_lines AS (
    SELECT * FROM kept_lines WHERE sale_amount IS NOT NULL
),
typed_products AS (
    SELECT product_id, product_name, product_description, subcategory_id,
           CAST(round(CAST(price_each AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS price_each,
           CAST(round(CAST(cost AS DECIMAL(18,6)), 2) AS DECIMAL(8,2)) AS cost,
           active
    FROM products
),
revised_subcategories AS (
    SELECT subcategory_id, subcategory,
           CASE WHEN subcategory_id IN (30, 59) THEN 8 ELSE category_id END AS category_id
    FROM subcategories
),
products_with_placeholder AS (
    SELECT * FROM typed_products
    UNION ALL
    SELECT 2000, 'No Product', NULL, 26, NULL, NULL, true
),
pricing AS (
    SELECT p.product_id,
           CASE WHEN c.category IN ('Accessories', 'Containers', 'Events', 'Gift Card', 'Grab & Go')
                  OR p.product_id = 2000
                  OR p.product_name ILIKE '%whls%'
                  OR p.product_name ILIKE '%polka%'
                THEN 'Each' ELSE 'PerPound' END AS pricing_type
    FROM products_with_placeholder p
    LEFT JOIN revised_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN categories c ON s.category_id = c.category_id
),
pack_moves(old_subcategory_id, new_subcategory_id) AS (
    VALUES (8, 90), (11, 91), (12, 92), (13, 93), (17, 94), (24, 95), (31, 96),
           (33, 97), (38, 98), (39, 99), (40, 100), (43, 101), (45, 102), (25, 66)
),
remapped_products AS (
    SELECT p.product_id, p.product_name, p.product_description,
           CASE WHEN p.product_id = 5 THEN 32
                WHEN p.product_name ILIKE '%whls%' AND m.new_subcategory_id IS NOT NULL THEN m.new_subcategory_id
                ELSE p.subcategory_id END AS subcategory_id,
           p.price_each, p.cost, p.active
    FROM products_with_placeholder p
    LEFT JOIN pack_moves m ON p.subcategory_id = m.old_subcategory_id
),
remapped_subcategories AS (
    SELECT * FROM revised_subcategories
    UNION ALL
    SELECT * FROM (VALUES (90, 'Vinegars', 6), (91, 'Baking', 6), (92, 'Sweeteners', 6), (93, 'Flours', 6),
                          (94, 'Seeds and Grains', 6), (95, 'Condiments', 6), (96, 'Canned', 6), (97, 'Salts', 6),
                          (98, 'Nuts', 6), (99, 'Nut Butters', 6), (100, 'Oils', 6), (101, 'Herbs and Spices', 6),
                          (102, 'Dairy', 6)) AS t(subcategory_id, subcategory, category_id)
),
local_flags AS (
    SELECT p.product_id,
           COALESCE(s.category_id = 8 OR p.subcategory_id = 60, false) AS local_product
    FROM remapped_products p
    LEFT JOIN remapped_subcategories s ON p.subcategory_id = s.subcategory_id
),
final_subcategories AS (
    SELECT subcategory_id, subcategory,
           CASE WHEN subcategory_id IN (55, 56, 63) THEN 16
                WHEN subcategory_id = 51 THEN 5
                WHEN category_id IN (8, 11, 12) THEN 3
                WHEN category_id = 7 THEN 6
                ELSE category_id END AS category_id
    FROM remapped_subcategories
),
final_categories AS (
    SELECT category_id, category FROM categories
    UNION ALL
    SELECT 16, 'Other'
),
product_dim AS (
    SELECT p.product_id, p.product_name, p.product_description, p.subcategory_id, p.price_each, p.cost,
           p.active, pr.pricing_type, lf.local_product
    FROM remapped_products p
    JOIN pricing pr ON p.product_id = pr.product_id
    JOIN local_flags lf ON p.product_id = lf.product_id
),
wholesale_customers AS (
    SELECT DISTINCT customer_id FROM (
        SELECT o.customer_id, p.product_id
        FROM clean_lines l
        JOIN std_orders o ON l.order_id = o.order_id
        JOIN typed_products p ON l.product_id = p.product_id
        JOIN revised_subcategories s ON p.subcategory_id = s.subcategory_id
        JOIN categories c ON s.category_id = c.category_id
        WHERE c.category IN ('Whls_Grocery', 'Whls_Selling Supplies')
          AND p.product_id <> 86
          AND o.customer_id IS NOT NULL
        GROUP BY o.customer_id, p.product_id
        HAVING sum(l.sale_amount) > 75
    )
),
first_dates AS (
    SELECT customer_id, min(order_date) AS first_date
    FROM std_orders
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
customer_dim AS (
    SELECT f.customer_id,
           CASE WHEN w.customer_id IS NOT NULL THEN 'Wholesale' ELSE 'Retail' END AS customer_type,
           last_day(f.first_date) AS cohort_month,
           CASE WHEN f.first_date IS NULL THEN 'AssignCohort'
                ELSE CAST(year(f.first_date) AS VARCHAR) || '-Q' || CAST(quarter(f.first_date) AS VARCHAR) END
             AS cohort_quarter
    FROM first_dates f
    LEFT JOIN wholesale_customers w ON f.customer_id = w.customer_id
    UNION ALL
    SELECT 'Unknown', 'Retail', NULL, NULL
),
wh_orders AS (
    SELECT order_id,
           COALESCE(customer_id, 'Unknown') AS customer_id,
           order_date,
           order_time,
           CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN CAST(order_date AS TIMESTAMP)
                     + to_seconds(CAST(substr(order_time, 1, 2) AS BIGINT) * 3600
                                  + CAST(substr(order_time, 4, 2) AS BIGINT) * 60
                                  + CAST(substr(order_time, 7, 2) AS BIGINT))
           END AS order_datetime,
           CAST(CASE WHEN order_date <= DATE '2021-09-19' THEN 1
                     WHEN order_date > DATE '2021-09-19' THEN 2 END AS SMALLINT) AS location_id
    FROM std_orders
),
wh_lines AS (
    SELECT line_id, order_id, COALESCE(product_id, 2000) AS product_id, quantity,
           line_price_each, sale_amount, cost
    FROM clean_lines
),
line_pounds AS (
    SELECT l.line_id,
           CASE WHEN p.pricing_type = 'Each' THEN CAST(0 AS DECIMAL(10,4))
                WHEN p.pricing_type = 'PerPound' AND p.price_each <> 0 THEN
                    CAST(CAST(sign(l.sale_amount) * sign(p.price_each)
                              * ((abs(CAST(l.sale_amount * 100 AS BIGINT)) * 20000 + abs(CAST(p.price_each * 100 AS BIGINT)))
                                 // (2 * abs(CAST(p.price_each * 100 AS BIGINT)))) AS DECIMAL(18,0))
                         * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4))
           END AS pounds_sold
    FROM wh_lines l
    LEFT JOIN product_dim p ON l.product_id = p.product_id
),
enriched_lines AS (
    SELECT l.line_id, l.order_id, o.order_date, o.order_datetime, o.location_id, o.customer_id,
           cu.customer_type, cu.cohort_month, cu.cohort_quarter,
           l.product_id, p.product_name, p.pricing_type, p.local_product, p.subcategory_id,
           s.subcategory, s.category_id, c.category,
           l.quantity, l.line_price_each, l.sale_amount, l.cost, lp.pounds_sold
    FROM wh_lines l
    JOIN wh_orders o ON l.order_id = o.order_id
    LEFT JOIN customer_dim cu ON o.customer_id = cu.customer_id
    LEFT JOIN product_dim p ON l.product_id = p.product_id
    LEFT JOIN final_subcategories s ON p.subcategory_id = s.subcategory_id
    LEFT JOIN final_categories c ON s.category_id = c.category_id
    JOIN line_pounds lp ON l.line_id = lp.line_id
)
,
monthly AS (
    SELECT last_day(order_date) AS transaction_month,
           CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
           CAST(CAST(sign(sum(sale_amount))
                     * ((abs(CAST(sum(sale_amount) * 100 AS BIGINT)) * 2 + dayofmonth(last_day(order_date)))
                        // (2 * dayofmonth(last_day(order_date)))) AS DECIMAL(18,0))
                * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS avg_daily_sales,
           count(DISTINCT order_id) AS transaction_count,
           CAST(sum(pounds_sold) AS DECIMAL(20,4)) AS pounds
    FROM enriched_lines
    GROUP BY last_day(order_date)
)
