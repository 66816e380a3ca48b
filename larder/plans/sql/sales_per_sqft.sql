WITH g AS (
    SELECT location_id, CAST(year(order_date) AS INTEGER) AS year,
           CAST(sum(sale_amount) AS DECIMAL(18,2)) AS sales,
           CAST(datediff('day', min(order_date), max(order_date)) + 1 AS INTEGER) AS days_in_period
    FROM enriched_lines GROUP BY location_id, year(order_date)
)
SELECT g.location_id, g.year, g.sales, g.days_in_period,
       CAST(g.sales AS DOUBLE) / g.days_in_period * 365 AS annualized_sales,
       sl.sqft,
       CAST(g.sales AS DOUBLE) / g.days_in_period * 365 / sl.sqft AS sales_per_sqft
FROM g LEFT JOIN store_locations sl ON g.location_id = sl.location_id
