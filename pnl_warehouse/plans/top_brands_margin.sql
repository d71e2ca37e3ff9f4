-- uses: brand_pnl
SELECT brand, vendor_name, total_revenue, total_cogs, gross_profit, gross_margin_pct,
       total_qty_sold, distinct_skus
FROM brand_pnl
WHERE gross_margin_pct > 0 AND total_qty_sold >= 200
ORDER BY gross_margin_pct DESC, brand ASC NULLS LAST
LIMIT 10
