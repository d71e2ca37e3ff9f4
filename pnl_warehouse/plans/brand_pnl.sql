-- uses: product_pnl
-- Brand profit and loss from the product rows; margin from the sums, rounded exactly.
WITH b AS (
    SELECT brand, max(vendor_name) AS vendor_name, sum(total_revenue) AS r, sum(total_cogs) AS c,
           sum(total_excise_tax) AS x, sum(gross_profit) AS g, sum(total_qty_sold) AS q,
           count(DISTINCT description) AS distinct_skus
    FROM product_pnl GROUP BY brand
), k AS (
    SELECT b.*, CAST(g * 100 AS HUGEINT) * 10000 AS m_n, CAST(r * 100 AS HUGEINT) AS m_d FROM b
)
SELECT brand, vendor_name,
       CAST(r AS DECIMAL(24,2)) AS total_revenue,
       CAST(c AS DECIMAL(24,2)) AS total_cogs,
       CAST(x AS DECIMAL(26,4)) AS total_excise_tax,
       CAST(g AS DECIMAL(24,2)) AS gross_profit,
       CAST(CASE WHEN r > 0 THEN CAST(CASE WHEN m_n < 0 THEN -((2 * -m_n + m_d) // (2 * m_d))
                                           ELSE (2 * m_n + m_d) // (2 * m_d) END AS DECIMAL(38,0)) * 0.01
                 ELSE 0 END AS DECIMAL(24,2)) AS gross_margin_pct,
       CAST(q AS BIGINT) AS total_qty_sold,
       CAST(distinct_skus AS BIGINT) AS distinct_skus
FROM k
