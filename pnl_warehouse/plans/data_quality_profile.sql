-- Rows, NULLs and space-padded text values per column of the six raw tables.
SELECT 'store_sales' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_count, count(*) FILTER (WHERE inventory_id LIKE ' %' OR inventory_id LIKE '% ') AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'store' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE store IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'brand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE brand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description LIKE ' %' OR description LIKE '% ') AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'size' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) FILTER (WHERE size LIKE ' %' OR size LIKE '% ') AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'sales_quantity' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE sales_quantity IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'sales_dollars' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE sales_dollars IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'sales_price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE sales_price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'sales_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE sales_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'volume' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE volume IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'classification' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE classification IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'excise_tax' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE excise_tax IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'vendor_no' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_no IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM store_sales
UNION ALL
SELECT 'store_sales' AS table_name, 'vendor_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_name IS NULL) AS null_count, count(*) FILTER (WHERE vendor_name LIKE ' %' OR vendor_name LIKE '% ') AS padded
FROM store_sales
UNION ALL
SELECT 'purchase_lines' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_count, count(*) FILTER (WHERE inventory_id LIKE ' %' OR inventory_id LIKE '% ') AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'store' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE store IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'brand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE brand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description LIKE ' %' OR description LIKE '% ') AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'size' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) FILTER (WHERE size LIKE ' %' OR size LIKE '% ') AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'vendor_number' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_number IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'vendor_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_name IS NULL) AS null_count, count(*) FILTER (WHERE vendor_name LIKE ' %' OR vendor_name LIKE '% ') AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'po_number' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE po_number IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'po_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE po_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'receiving_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE receiving_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'invoice_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE invoice_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'pay_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE pay_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'purchase_price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE purchase_price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE quantity IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'dollars' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE dollars IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'purchase_lines' AS table_name, 'classification' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE classification IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM purchase_lines
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'vendor_number' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_number IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'vendor_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_name IS NULL) AS null_count, count(*) FILTER (WHERE vendor_name LIKE ' %' OR vendor_name LIKE '% ') AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'invoice_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE invoice_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'po_number' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE po_number IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'po_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE po_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'pay_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE pay_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'quantity' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE quantity IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'dollars' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE dollars IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'freight' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE freight IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM vendor_invoices
UNION ALL
SELECT 'vendor_invoices' AS table_name, 'approval' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE approval IS NULL) AS null_count, count(*) FILTER (WHERE approval LIKE ' %' OR approval LIKE '% ') AS padded
FROM vendor_invoices
UNION ALL
SELECT 'stock_opening' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_count, count(*) FILTER (WHERE inventory_id LIKE ' %' OR inventory_id LIKE '% ') AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'store' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE store IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'city' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city LIKE ' %' OR city LIKE '% ') AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'brand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE brand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description LIKE ' %' OR description LIKE '% ') AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'size' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) FILTER (WHERE size LIKE ' %' OR size LIKE '% ') AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'on_hand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE on_hand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_opening' AS table_name, 'start_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE start_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_opening
UNION ALL
SELECT 'stock_closing' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE inventory_id IS NULL) AS null_count, count(*) FILTER (WHERE inventory_id LIKE ' %' OR inventory_id LIKE '% ') AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'store' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE store IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'city' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) FILTER (WHERE city LIKE ' %' OR city LIKE '% ') AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'brand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE brand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description LIKE ' %' OR description LIKE '% ') AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'size' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) FILTER (WHERE size LIKE ' %' OR size LIKE '% ') AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'on_hand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE on_hand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_closing
UNION ALL
SELECT 'stock_closing' AS table_name, 'end_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE end_date IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM stock_closing
UNION ALL
SELECT 'price_list' AS table_name, 'brand' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE brand IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'description' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE description IS NULL) AS null_count, count(*) FILTER (WHERE description LIKE ' %' OR description LIKE '% ') AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'size' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE size IS NULL) AS null_count, count(*) FILTER (WHERE size LIKE ' %' OR size LIKE '% ') AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'volume' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE volume IS NULL) AS null_count, count(*) FILTER (WHERE volume LIKE ' %' OR volume LIKE '% ') AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'classification' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE classification IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'purchase_price' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE purchase_price IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'vendor_number' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_number IS NULL) AS null_count, CAST(NULL AS BIGINT) AS padded
FROM price_list
UNION ALL
SELECT 'price_list' AS table_name, 'vendor_name' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE vendor_name IS NULL) AS null_count, count(*) FILTER (WHERE vendor_name LIKE ' %' OR vendor_name LIKE '% ') AS padded
FROM price_list
