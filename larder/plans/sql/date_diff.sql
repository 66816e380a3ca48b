WITH span AS (SELECT location_id, CAST(datediff('day', min(order_date), max(order_date)) AS INTEGER) AS days FROM wh_orders GROUP BY location_id)
SELECT o.location_id, o.order_id,
       CASE WHEN regexp_full_match(o.order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CAST(substr(o.order_time, 1, 2) AS INTEGER) * 3600 + CAST(substr(o.order_time, 4, 2) AS INTEGER) * 60
                 + CAST(substr(o.order_time, 7, 2) AS INTEGER) END AS seconds_since_midnight,
       s.days
FROM wh_orders o LEFT JOIN span s ON o.location_id = s.location_id
