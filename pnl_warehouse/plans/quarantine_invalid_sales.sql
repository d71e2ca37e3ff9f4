-- Rejected till lines with the first reason they fail.
SELECT *, CASE WHEN sales_dollars IS NULL THEN 'missing_amount'
               WHEN sales_quantity IS NULL THEN 'missing_quantity'
               ELSE 'non_positive_quantity' END AS reason
FROM store_sales
WHERE sales_dollars IS NULL OR sales_quantity IS NULL OR sales_quantity <= 0
