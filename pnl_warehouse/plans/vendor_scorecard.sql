-- uses: vendor_purchase_spend, purchase_lead_time, vendor_payment_days, invoice_freight_by_vendor, invoice_po_reconciliation
-- One row per vendor: spend, lead time, payment, invoice accuracy and freight share.
WITH order_vendor AS (
    SELECT po_number, max(vendor_number) AS vendor_number FROM purchase_lines WHERE po_number IS NOT NULL GROUP BY 1
), accuracy AS (
    SELECT o.vendor_number, count(*) AS checked, count(*) FILTER (WHERE r.status = 'mismatch') AS mismatched
    FROM invoice_po_reconciliation AS r LEFT JOIN order_vendor AS o ON r.po_number = o.po_number
    WHERE r.status IN ('match', 'mismatch') GROUP BY 1
), ids AS (
    SELECT vendor_number FROM vendor_purchase_spend UNION SELECT vendor_number FROM purchase_lead_time
    UNION SELECT vendor_number FROM vendor_payment_days UNION SELECT vendor_number FROM invoice_freight_by_vendor
    UNION SELECT vendor_number FROM accuracy
)
SELECT i.vendor_number, s.spend AS purchase_spend, s.orders, l.avg_lead_days, p.avg_days_to_pay,
       p.unpaid AS unpaid_invoices, f.freight_pct, coalesce(a.mismatched, 0) AS mismatched_invoices,
       CASE WHEN a.checked > 0 THEN a.mismatched / a.checked END AS mismatch_rate
FROM ids AS i
LEFT JOIN vendor_purchase_spend AS s ON s.vendor_number IS NOT DISTINCT FROM i.vendor_number
LEFT JOIN purchase_lead_time AS l ON l.vendor_number IS NOT DISTINCT FROM i.vendor_number
LEFT JOIN vendor_payment_days AS p ON p.vendor_number IS NOT DISTINCT FROM i.vendor_number
LEFT JOIN invoice_freight_by_vendor AS f ON f.vendor_number IS NOT DISTINCT FROM i.vendor_number
LEFT JOIN accuracy AS a ON a.vendor_number IS NOT DISTINCT FROM i.vendor_number
