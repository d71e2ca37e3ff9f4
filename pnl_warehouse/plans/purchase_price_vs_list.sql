-- Mean unit cost paid per product against its price-list unit cost.
WITH p AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(purchase_price) AS ps, count(purchase_price) AS pn
    FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0 GROUP BY 1, 2, 3
), l AS (
    SELECT brand, trim(description, ' ') AS description, size, max(purchase_price) AS list_cost
    FROM price_list GROUP BY 1, 2, 3 HAVING max(purchase_price) IS NOT NULL
)
SELECT p.brand, p.description, p.size, CAST(ps AS DOUBLE) / NULLIF(pn, 0) AS avg_paid, list_cost,
       CASE WHEN list_cost <> 0
            THEN (CAST(ps AS DOUBLE) / NULLIF(pn, 0) - CAST(list_cost AS DOUBLE)) / CAST(list_cost AS DOUBLE) * 100 END AS variance_pct
FROM p JOIN l ON p.brand = l.brand AND p.description = l.description AND p.size = l.size
