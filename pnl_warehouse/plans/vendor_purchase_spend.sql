-- Spend, units, lines, orders and products per vendor number.
SELECT vendor_number, CAST(sum(dollars) AS DECIMAL(22,2)) AS spend, CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS lines, count(DISTINCT po_number) AS orders,
       count(DISTINCT struct_pack(b := brand, d := trim(description, ' '), s := size)) AS products
FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0
GROUP BY 1
