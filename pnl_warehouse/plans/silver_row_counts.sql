-- uses: dim_date, fact_inventory
-- Rows of the seven silver tables.
SELECT 'dim_product' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT brand, description, size, volume, classification, vendor_number,
                                     trim(vendor_name, ' ') FROM price_list)) AS rows
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM (SELECT DISTINCT store, trim(city, ' ') FROM stock_opening))
UNION ALL SELECT 'dim_vendor', (SELECT count(*) FROM (SELECT DISTINCT vendor_number, trim(vendor_name, ' ') FROM purchase_lines))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0)
UNION ALL SELECT 'fact_purchases', (SELECT count(*) FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0)
UNION ALL SELECT 'fact_inventory', (SELECT count(*) FROM fact_inventory)
