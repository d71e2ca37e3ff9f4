-- Per product: totals of valid till lines (amount present, quantity > 0).
SELECT brand, trim(description, ' ') AS description, size,
       CAST(sum(sales_dollars) AS DECIMAL(22,2)) AS total_revenue,
       CAST(sum(sales_quantity) AS BIGINT) AS total_qty_sold,
       CAST(sum(excise_tax) AS DECIMAL(22,4)) AS total_excise_tax,
       CAST(sum(sales_price) AS DOUBLE) / NULLIF(count(sales_price), 0) AS avg_sales_price,
       max(vendor_no) AS vendor_number
FROM store_sales
WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
GROUP BY 1, 2, 3
