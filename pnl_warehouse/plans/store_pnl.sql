-- Profit and loss per store: valid sales against all valid purchase spend of the store.
WITH s AS (
    SELECT store, sum(sales_dollars) AS r, sum(excise_tax) AS x, sum(sales_quantity) AS u,
           count(DISTINCT struct_pack(b := brand, d := trim(description, ' '), z := size)) AS n
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1
), p AS (
    SELECT store, sum(dollars) AS c FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0 GROUP BY 1
), k AS (
    SELECT s.*, coalesce(p.c, 0) AS c, CAST((s.r - coalesce(p.c, 0) - s.x) * 10000 AS HUGEINT) * 100 AS m_n,
           CAST(s.r * 100 AS HUGEINT) AS m_d
    FROM s LEFT JOIN p ON s.store = p.store
)
SELECT store, CAST(r AS DECIMAL(24,2)) AS total_revenue, CAST(c AS DECIMAL(24,2)) AS total_cogs,
       CAST(x AS DECIMAL(26,4)) AS total_excise_tax, CAST(round(r - c - x, 2) AS DECIMAL(24,2)) AS gross_profit,
       CAST(CASE WHEN r > 0 THEN CAST(CASE WHEN m_n < 0 THEN -((2 * -m_n + m_d) // (2 * m_d))
                                           ELSE (2 * m_n + m_d) // (2 * m_d) END AS DECIMAL(38,0)) * 0.01
                 ELSE 0 END AS DECIMAL(24,2)) AS gross_margin_pct,
       CAST(u AS BIGINT) AS units_sold, n AS products_sold
FROM k
