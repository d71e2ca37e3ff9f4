-- Revenue and units per store and ISO week.
SELECT store, CAST(isoyear(sales_date) AS INTEGER) AS iso_year, CAST(weekofyear(sales_date) AS INTEGER) AS iso_week,
       CAST(sum(sales_dollars) AS DECIMAL(22,2)) AS revenue, CAST(sum(sales_quantity) AS BIGINT) AS units
FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND sales_date IS NOT NULL
GROUP BY 1, 2, 3
