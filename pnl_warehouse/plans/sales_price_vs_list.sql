-- Mean till price per product against its retail list price.
WITH s AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(sales_price) AS ps, count(sales_price) AS pn
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1, 2, 3
), l AS (
    SELECT brand, trim(description, ' ') AS description, size, max(price) AS list_price
    FROM price_list GROUP BY 1, 2, 3 HAVING max(price) IS NOT NULL
)
SELECT s.brand, s.description, s.size, CAST(ps AS DOUBLE) / NULLIF(pn, 0) AS avg_price, list_price,
       CASE WHEN list_price <> 0
            THEN (CAST(list_price AS DOUBLE) - CAST(ps AS DOUBLE) / NULLIF(pn, 0)) / CAST(list_price AS DOUBLE) * 100 END AS discount_pct
FROM s JOIN l ON s.brand = l.brand AND s.description = l.description AND s.size = l.size
