-- Till lines exported more than once, with their number of copies.
SELECT inventory_id, store, brand, description, size, sales_quantity, sales_dollars, sales_price, sales_date,
       volume, classification, excise_tax, vendor_no, vendor_name, count(*) AS copies
FROM store_sales
GROUP BY ALL
HAVING count(*) >= 2
