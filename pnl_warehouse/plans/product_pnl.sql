-- Product profit and loss, rounded exactly (halves away from zero) with integer arithmetic.
WITH s AS (
    SELECT brand, trim(description, ' ') AS description, size,
           sum(sales_dollars) AS r, sum(sales_quantity) AS q, sum(excise_tax) AS x,
           sum(sales_price) AS ps, count(sales_price) AS pn, max(vendor_no) AS sv
    FROM store_sales
    WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
    GROUP BY 1, 2, 3
), p AS (
    SELECT brand, trim(description, ' ') AS description, size,
           sum(dollars) AS c, sum(purchase_price) AS cs, count(purchase_price) AS cn,
           max(vendor_number) AS pv
    FROM purchase_lines
    WHERE dollars IS NOT NULL AND quantity > 0
    GROUP BY 1, 2, 3
), v AS (
    SELECT DISTINCT vendor_number, trim(vendor_name, ' ') AS vendor_name FROM purchase_lines
), j AS (
    SELECT s.brand, s.description, s.size, s.r, coalesce(p.c, 0) AS c, s.x, s.q, s.ps, s.pn,
           p.cs, p.cn, coalesce(p.pv, s.sv) AS vn
    FROM s LEFT JOIN p ON s.brand = p.brand AND s.description = p.description AND s.size = p.size
), k AS (
    SELECT j.*, coalesce(v.vendor_name, 'UNKNOWN') AS vendor_name,
           CAST((r - c - x) * 10000 AS HUGEINT) * 100 AS m_n, CAST(r * 100 AS HUGEINT) AS m_d,
           CAST(ps * 100 AS HUGEINT) AS sp_n, CAST(pn AS HUGEINT) AS sp_d,
           CAST(cs * 10000 AS HUGEINT) AS pp_n, CAST(cn AS HUGEINT) * 100 AS pp_d
    FROM j LEFT JOIN v ON j.vn = v.vendor_number
)
SELECT brand, description, size, vendor_name,
       CAST(r AS DECIMAL(24,2)) AS total_revenue,
       CAST(c AS DECIMAL(24,2)) AS total_cogs,
       CAST(x AS DECIMAL(26,4)) AS total_excise_tax,
       CAST(round(r - c - x, 2) AS DECIMAL(24,2)) AS gross_profit,
       CAST(CASE WHEN r > 0 THEN CAST(CASE WHEN m_n < 0 THEN -((2 * -m_n + m_d) // (2 * m_d))
                                           ELSE (2 * m_n + m_d) // (2 * m_d) END AS DECIMAL(38,0)) * 0.01
                 ELSE 0 END AS DECIMAL(24,2)) AS gross_margin_pct,
       CAST(q AS BIGINT) AS total_qty_sold,
       CAST(CAST(CASE WHEN sp_n < 0 THEN -((2 * -sp_n + sp_d) // (2 * sp_d))
                      ELSE (2 * sp_n + sp_d) // (2 * sp_d) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(24,2)) AS avg_sales_price,
       CAST(coalesce(CAST(CASE WHEN pp_n < 0 THEN -((2 * -pp_n + pp_d) // (2 * pp_d))
                               ELSE (2 * pp_n + pp_d) // (2 * pp_d) END AS DECIMAL(38,0)) * 0.01, 0) AS DECIMAL(24,2)) AS avg_purchase_price
FROM k
