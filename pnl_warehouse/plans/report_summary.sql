-- uses: top_products_profit, top_products_margin, top_brands_profit, top_brands_margin, drop_candidates_products, drop_candidates_brands
-- One row per exported report: its name, title and row count.
SELECT 'top_products_profit' AS report, 'Top 10 Products by Profit' AS title, count(*) AS rows, CAST(NULL AS VARCHAR) AS error FROM top_products_profit
UNION ALL SELECT 'top_products_margin', 'Top 10 Products by Margin', count(*), NULL FROM top_products_margin
UNION ALL SELECT 'top_brands_profit', 'Top 10 Brands by Profit', count(*), NULL FROM top_brands_profit
UNION ALL SELECT 'top_brands_margin', 'Top 10 Brands by Margin', count(*), NULL FROM top_brands_margin
UNION ALL SELECT 'drop_candidates_products', 'Drop Candidates (Products)', count(*), NULL FROM drop_candidates_products
UNION ALL SELECT 'drop_candidates_brands', 'Drop Candidates (Brands)', count(*), NULL FROM drop_candidates_brands
