-- uses: brand_pnl
SELECT brand, vendor_name, total_revenue, total_cogs, gross_profit, gross_margin_pct,
       total_qty_sold, distinct_skus
FROM brand_pnl
WHERE gross_profit < 0 AND total_qty_sold >= 200
ORDER BY gross_profit ASC, brand ASC NULLS LAST

