-- Revenue, units and excise per product and month of sale.
SELECT brand, trim(description, ' ') AS description, size, CAST(date_trunc('month', sales_date) AS DATE) AS month,
       CAST(sum(sales_dollars) AS DECIMAL(22,2)) AS revenue, CAST(sum(sales_quantity) AS BIGINT) AS units,
       CAST(sum(excise_tax) AS DECIMAL(22,4)) AS excise
FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
GROUP BY 1, 2, 3, 4
