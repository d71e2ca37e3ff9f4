-- uses: latest_vendor_invoice
-- Invoiced amount, freight and freight share per vendor, one invoice per order.
WITH v AS (
    SELECT vendor_number, count(*) AS orders, sum(dollars) AS d, coalesce(sum(freight), 0) AS f
    FROM latest_vendor_invoice GROUP BY 1
), k AS (
    SELECT *, CAST(f * 100 AS HUGEINT) * 10000 AS m_n, CAST(d * 100 AS HUGEINT) AS m_d FROM v
)
SELECT vendor_number, orders, CAST(d AS DECIMAL(22,2)) AS dollars, CAST(f AS DECIMAL(22,2)) AS freight,
       CAST(CASE WHEN d > 0 THEN CAST(CASE WHEN m_n < 0 THEN -((2 * -m_n + m_d) // (2 * m_d))
                                           ELSE (2 * m_n + m_d) // (2 * m_d) END AS DECIMAL(38,0)) * 0.01 END
            AS DECIMAL(24,2)) AS freight_pct
FROM k
