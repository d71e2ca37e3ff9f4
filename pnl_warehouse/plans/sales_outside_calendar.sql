-- Lines dated outside 2016 or undated, with the distance to the calendar in days.
SELECT inventory_id, store, sales_date,
       CAST(CASE WHEN sales_date < DATE '2016-01-01' THEN sales_date - DATE '2016-01-01'
                 WHEN sales_date > DATE '2016-12-31' THEN sales_date - DATE '2016-12-31' END AS INTEGER) AS days_outside
FROM store_sales
WHERE sales_date IS NULL OR sales_date < DATE '2016-01-01' OR sales_date > DATE '2016-12-31'
