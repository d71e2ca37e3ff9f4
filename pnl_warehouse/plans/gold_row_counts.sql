-- uses: product_pnl, brand_pnl
-- Rows of the two gold tables.
SELECT 'product_pnl' AS table_name, count(*) AS rows FROM product_pnl
UNION ALL
SELECT 'brand_pnl', count(*) FROM brand_pnl
