-- Per product: totals of valid purchase lines (cost present, quantity > 0).
SELECT brand, trim(description, ' ') AS description, size,
       CAST(sum(dollars) AS DECIMAL(22,2)) AS total_cogs,
       CAST(sum(quantity) AS BIGINT) AS total_qty_purchased,
       CAST(sum(purchase_price) AS DOUBLE) / NULLIF(count(purchase_price), 0) AS avg_purchase_price,
       max(vendor_number) AS vendor_number
FROM purchase_lines
WHERE dollars IS NOT NULL AND quantity > 0
GROUP BY 1, 2, 3
