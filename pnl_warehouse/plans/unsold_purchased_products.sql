-- Products bought but never sold (NULL key parts never match a sale).
WITH b AS (
    SELECT brand, trim(description, ' ') AS description, size, sum(dollars) AS spend, sum(quantity) AS units
    FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0 GROUP BY 1, 2, 3
), s AS (
    SELECT DISTINCT brand, trim(description, ' ') AS description, size FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
)
SELECT brand, description, size, CAST(spend AS DECIMAL(22,2)) AS spend, CAST(units AS BIGINT) AS units
FROM b
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.brand = b.brand AND s.description = b.description AND s.size = b.size)
