-- Per store: revenue, units, lines, distinct products and first and last sale date.
SELECT store, CAST(sum(sales_dollars) AS DECIMAL(22,2)) AS revenue, CAST(sum(sales_quantity) AS BIGINT) AS units,
       count(*) AS lines,
       count(DISTINCT struct_pack(b := brand, d := trim(description, ' '), s := size)) AS products,
       min(sales_date) AS first_date, max(sales_date) AS last_date
FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
GROUP BY 1
