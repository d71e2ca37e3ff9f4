-- uses: dim_date, fact_inventory
-- For every fact row, the number of rows it meets in each dimension.
WITH sales AS (
    SELECT row_number() OVER () AS id, brand, trim(description, ' ') AS description, size, store AS store_id, vendor_no AS vendor, sales_date AS day
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
), purchases AS (
    SELECT row_number() OVER () AS id, brand, trim(description, ' ') AS description, size, store AS store_id, vendor_number AS vendor, receiving_date AS day
    FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0
), inventory AS (
    SELECT row_number() OVER () AS id, brand, description, size, store_id FROM fact_inventory
), facts AS (
    SELECT 'fact_sales' AS fact, * FROM sales UNION ALL SELECT 'fact_purchases', * FROM purchases
    UNION ALL SELECT 'fact_inventory', *, NULL, NULL FROM inventory
), products AS (
    SELECT DISTINCT brand, description, size, volume, classification, vendor_number, trim(vendor_name, ' ') AS vendor_name FROM price_list
), stores AS (
    SELECT DISTINCT store AS store_id, trim(city, ' ') AS city FROM stock_opening
), vendors AS (
    SELECT DISTINCT vendor_number, trim(vendor_name, ' ') AS vendor_name FROM purchase_lines
), met AS (
    SELECT fact, 'dim_product' AS dimension, id, count(p.brand) AS n
    FROM facts f LEFT JOIN products p ON f.brand = p.brand AND f.description = p.description AND f.size = p.size GROUP BY fact, id
    UNION ALL SELECT fact, 'dim_store', id, count(s.store_id) FROM facts f LEFT JOIN stores s ON f.store_id = s.store_id GROUP BY fact, id
    UNION ALL SELECT fact, 'dim_vendor', id, count(v.vendor_number)
    FROM facts f LEFT JOIN vendors v ON f.vendor = v.vendor_number WHERE fact <> 'fact_inventory' GROUP BY fact, id
    UNION ALL SELECT fact, 'dim_date', id, count(d.date_key)
    FROM facts f LEFT JOIN dim_date d ON f.day = d.date_key WHERE fact <> 'fact_inventory' GROUP BY fact, id
)
SELECT fact, dimension, count(*) AS rows, count(*) FILTER (n = 0) AS unmatched, count(*) FILTER (n > 1) AS multiplied
FROM met GROUP BY fact, dimension
