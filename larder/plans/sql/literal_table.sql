SELECT location_id, CASE WHEN location_id = 1 THEN 'first site' WHEN location_id = 2 THEN 'second site' END AS site,
       count(*) AS orders
FROM wh_orders GROUP BY location_id
