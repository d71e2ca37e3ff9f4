-- Pareto classes of products by cumulative revenue share.
WITH p AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(sales_dollars) AS r
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1, 2, 3 HAVING sum(sales_dollars) > 0
), k AS (
    SELECT *,
           row_number() OVER w AS rk,
           sum(r) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           sum(r) OVER () AS tot
    FROM p
    WINDOW w AS (ORDER BY r DESC, brand ASC NULLS LAST, description ASC NULLS LAST, size ASC NULLS LAST)
)
SELECT brand, description, size, CAST(r AS DECIMAL(22,2)) AS revenue, CAST(rk AS BIGINT) AS rank,
       CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS cum_share,
       CASE WHEN cum * 100 <= tot * 80 THEN 'A' WHEN cum * 100 <= tot * 95 THEN 'B' ELSE 'C' END AS class
FROM k
