-- uses: latest_vendor_invoice
-- Each order's line totals against its latest invoice, with a status.
WITH l AS (
    SELECT po_number, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS line_qty,
           CAST(sum(coalesce(dollars, 0)) AS DECIMAL(22,2)) AS line_dollars
    FROM purchase_lines WHERE po_number IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.po_number, i.po_number) AS po_number, l.line_qty, l.line_dollars,
       i.quantity AS invoice_qty, i.dollars AS invoice_dollars,
       CASE WHEN i.po_number IS NULL THEN 'no_invoice'
            WHEN l.po_number IS NULL THEN 'no_lines'
            WHEN l.line_qty = i.quantity AND l.line_dollars = i.dollars THEN 'match'
            ELSE 'mismatch' END AS status
FROM l FULL OUTER JOIN latest_vendor_invoice AS i ON l.po_number = i.po_number
