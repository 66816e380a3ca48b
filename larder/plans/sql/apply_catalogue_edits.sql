WITH edited AS (
    SELECT product_id,
           CASE WHEN product_id BETWEEN 396 AND 398 THEN 30
                WHEN product_id BETWEEN 279 AND 284 OR product_id = 486 THEN 65
                ELSE subcategory_id END AS subcategory_id,
           CASE WHEN product_id BETWEEN 407 AND 446 OR product_id BETWEEN 475 AND 481
                  OR product_id BETWEEN 655 AND 662 OR product_id BETWEEN 736 AND 743 THEN 'Each'
                ELSE pricing_type END AS pricing_type,
           local_product OR product_id BETWEEN 396 AND 398 OR product_id BETWEEN 279 AND 284
                  OR product_id = 486 OR product_id BETWEEN 525 AND 527 AS local_product
    FROM product_dim
)
SELECT product_id, e.subcategory_id, CASE WHEN s.subcategory_id = 60 THEN 'Salsa' ELSE s.subcategory END AS subcategory,
       pricing_type, local_product
FROM edited e LEFT JOIN final_subcategories s ON s.subcategory_id = e.subcategory_id
