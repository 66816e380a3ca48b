SELECT order_id, order_date, order_time,
       CASE WHEN regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(order_date AS TIMESTAMP) + to_seconds(CAST(substr(order_time, 1, 2) AS BIGINT) * 3600
                 + CAST(substr(order_time, 4, 2) AS BIGINT) * 60 + CAST(substr(order_time, 7, 2) AS BIGINT)) END AS order_datetime
FROM order_headers WHERE order_id IS NOT NULL
