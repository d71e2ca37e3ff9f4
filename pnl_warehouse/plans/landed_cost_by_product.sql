-- uses: latest_vendor_invoice
-- Purchase cost per product plus each order's freight spread over its lines by value.
WITH v AS (
    SELECT po_number, brand, trim(description, ' ') AS description, size, dollars, quantity,
           sum(dollars) OVER (PARTITION BY po_number) AS od
    FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0
), a AS (
    SELECT v.*, CASE WHEN od > 0 AND i.freight IS NOT NULL
                     THEN CAST(i.freight AS DOUBLE) * CAST(v.dollars AS DOUBLE) / CAST(od AS DOUBLE) ELSE 0 END AS share
    FROM v LEFT JOIN latest_vendor_invoice AS i ON v.po_number = i.po_number
)
SELECT brand, description, size, CAST(sum(dollars) AS DECIMAL(22,2)) AS purchase_dollars,
       CAST(sum(share) AS DOUBLE) AS freight, CAST(sum(dollars) AS DOUBLE) + sum(share) AS landed_cost,
       CAST(sum(quantity) AS BIGINT) AS units
FROM a GROUP BY 1, 2, 3
