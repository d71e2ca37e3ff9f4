-- uses: product_pnl
SELECT brand, description, size, vendor_name, total_revenue, total_cogs, gross_profit,
       gross_margin_pct, total_qty_sold
FROM product_pnl
WHERE gross_profit < 0 AND total_qty_sold >= 100
ORDER BY gross_profit ASC, brand ASC NULLS LAST, description ASC NULLS LAST, size ASC NULLS LAST,
         vendor_name ASC NULLS LAST

