-- uses: product_pnl
-- Raw sums per brand and measure, and what became of them on the way to the brand profit and loss.
WITH s AS (SELECT *, coalesce(sales_dollars IS NOT NULL AND sales_quantity > 0, FALSE) AS ok FROM store_sales),
p AS (SELECT *, trim(description, ' ') AS d, coalesce(dollars IS NOT NULL AND quantity > 0, FALSE) AS ok FROM purchase_lines),
raw AS (
    SELECT brand, 'revenue' AS measure, CAST(sum(sales_dollars) AS DECIMAL(26,4)) AS r, CAST(sum(sales_dollars) FILTER (NOT ok) AS DECIMAL(26,4)) AS i, CAST(0 AS DECIMAL(26,4)) AS u FROM s GROUP BY 1
    UNION ALL SELECT brand, 'units', CAST(sum(sales_quantity) AS DECIMAL(26,4)), CAST(sum(sales_quantity) FILTER (NOT ok) AS DECIMAL(26,4)), 0 FROM s GROUP BY 1
    UNION ALL SELECT brand, 'excise', CAST(sum(excise_tax) AS DECIMAL(26,4)), CAST(sum(excise_tax) FILTER (NOT ok) AS DECIMAL(26,4)), 0 FROM s GROUP BY 1
    UNION ALL SELECT brand, 'cost', CAST(sum(dollars) AS DECIMAL(26,4)), CAST(sum(dollars) FILTER (NOT ok) AS DECIMAL(26,4)),
        sum(dollars) FILTER (ok AND NOT EXISTS (SELECT 1 FROM product_pnl g WHERE g.brand = p.brand AND g.description = p.d AND g.size = p.size)) FROM p GROUP BY 1
), figures AS (
    SELECT brand, unnest(['revenue', 'units', 'excise', 'cost']) AS measure,
           unnest([CAST(total_revenue AS DECIMAL(26,4)), CAST(total_qty_sold AS DECIMAL(26,4)), total_excise_tax, CAST(total_cogs AS DECIMAL(26,4))]) AS v,
           row_number() OVER (PARTITION BY brand, description, size) > 1 AS again
    FROM product_pnl
), gold AS (SELECT brand, measure, sum(v) AS g, sum(v) FILTER (again) AS d FROM figures GROUP BY 1, 2),
keys AS (
    SELECT brand, unnest(['revenue', 'units', 'excise', 'cost']) AS measure FROM (SELECT brand FROM store_sales UNION SELECT brand FROM purchase_lines)
)
SELECT k.brand, k.measure, CAST(coalesce(r, 0) AS DECIMAL(26,4)) AS raw, CAST(coalesce(i, 0) AS DECIMAL(26,4)) AS invalid,
       CAST(coalesce(u, 0) AS DECIMAL(26,4)) AS unmatched, CAST(coalesce(d, 0) AS DECIMAL(26,4)) AS doubled, CAST(coalesce(g, 0) AS DECIMAL(26,4)) AS reported
FROM keys k
LEFT JOIN raw ON raw.measure = k.measure AND raw.brand IS NOT DISTINCT FROM k.brand
LEFT JOIN gold ON gold.measure = k.measure AND gold.brand IS NOT DISTINCT FROM k.brand
