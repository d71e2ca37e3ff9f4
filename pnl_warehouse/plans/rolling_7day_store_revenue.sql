-- Each store's revenue over the trailing seven calendar days, for every day it sold.
WITH d AS (
    SELECT store, sales_date, sum(sales_dollars) AS r
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND sales_date IS NOT NULL GROUP BY 1, 2
)
SELECT store, sales_date, CAST(r AS DECIMAL(22,2)) AS day_revenue,
       CAST(sum(r) OVER (PARTITION BY store ORDER BY sales_date
                         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS revenue_7d
FROM d
