-- The five best-selling products by revenue in each store.
WITH p AS (
    SELECT store, brand, trim(description, ' ') AS description, size, sum(sales_dollars) AS r
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1, 2, 3, 4
), k AS (
    SELECT *, row_number() OVER (PARTITION BY store ORDER BY r DESC, brand ASC NULLS LAST,
                                 description ASC NULLS LAST, size ASC NULLS LAST) AS rk
    FROM p
)
SELECT store, CAST(rk AS INTEGER) AS rank, brand, description, size, CAST(r AS DECIMAL(22,2)) AS revenue
FROM k WHERE rk <= 5
