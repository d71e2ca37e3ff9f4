-- uses: product_pnl
-- Profit and loss per vendor name from the product rows.
WITH b AS (
    SELECT vendor_name, sum(total_revenue) AS r, sum(total_cogs) AS c, sum(gross_profit) AS g,
           sum(total_qty_sold) AS q, count(*) AS products
    FROM product_pnl GROUP BY vendor_name
), k AS (
    SELECT b.*, CAST(g * 100 AS HUGEINT) * 10000 AS m_n, CAST(r * 100 AS HUGEINT) AS m_d FROM b
)
SELECT vendor_name,
       CAST(r AS DECIMAL(24,2)) AS total_revenue,
       CAST(c AS DECIMAL(24,2)) AS total_cogs,
       CAST(g AS DECIMAL(24,2)) AS gross_profit,
       CAST(CASE WHEN r > 0 THEN CAST(CASE WHEN m_n < 0 THEN -((2 * -m_n + m_d) // (2 * m_d))
                                           ELSE (2 * m_n + m_d) // (2 * m_d) END AS DECIMAL(38,0)) * 0.01
                 ELSE 0 END AS DECIMAL(24,2)) AS gross_margin_pct,
       CAST(q AS BIGINT) AS total_qty_sold,
       CAST(products AS BIGINT) AS products
FROM k
