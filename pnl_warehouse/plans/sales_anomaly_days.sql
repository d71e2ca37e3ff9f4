-- Store days more than three population standard deviations from the store's mean day.
WITH d AS (
    SELECT store, sales_date, sum(sales_dollars) AS r
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND store IS NOT NULL AND sales_date IS NOT NULL GROUP BY 1, 2
), s AS (
    SELECT *, avg(CAST(r AS DOUBLE)) OVER (PARTITION BY store) AS m,
           stddev_pop(CAST(r AS DOUBLE)) OVER (PARTITION BY store) AS sd
    FROM d
)
SELECT store, sales_date, CAST(r AS DECIMAL(22,2)) AS revenue, (CAST(r AS DOUBLE) - m) / sd AS z
FROM s WHERE sd > 0 AND abs(CAST(r AS DOUBLE) - m) > 3 * sd
