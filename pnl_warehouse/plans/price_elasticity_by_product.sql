-- Log-log least-squares slope of units on price across each product's price points.
WITH pts AS (
    SELECT brand, trim(description, ' ') AS description, size, sales_price, sum(sales_quantity) AS u
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND sales_price > 0 GROUP BY 1, 2, 3, 4
)
SELECT brand, description, size, count(*) AS price_points,
       regr_slope(ln(CAST(u AS DOUBLE)), ln(CAST(sales_price AS DOUBLE))) AS elasticity
FROM pts GROUP BY 1, 2, 3 HAVING count(*) >= 3
