-- uses: latest_vendor_invoice
-- Orders owed at each month end: invoiced and not paid, or received and not invoiced.
WITH lines AS (
    SELECT po_number, sum(dollars) AS goods, min(receiving_date) AS received, min(vendor_number) AS v
    FROM purchase_lines WHERE po_number IS NOT NULL AND dollars IS NOT NULL AND quantity > 0 GROUP BY 1
), ends AS (
    SELECT CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end
    FROM generate_series(DATE '2016-01-01', DATE '2016-12-01', INTERVAL 1 MONTH) AS t(d)
), orders AS (
    SELECT e.month_end, i.po_number IS NOT NULL AS invoiced, i.invoice_date, i.vendor_number AS iv, l.v, l.goods,
           coalesce(i.dollars, 0) + coalesce(i.freight, 0) AS billed,
           coalesce(i.invoice_date <= month_end AND (i.pay_date > month_end OR i.pay_date IS NULL), FALSE) AS unpaid,
           coalesce((i.invoice_date > month_end OR i.invoice_date IS NULL) AND l.received <= month_end, FALSE) AS unbilled
    FROM lines l FULL JOIN latest_vendor_invoice i ON l.po_number = i.po_number CROSS JOIN ends e
)
SELECT month_end, CASE WHEN invoiced THEN iv ELSE v END AS vendor_number,
       count(*) FILTER (unpaid) AS unpaid_orders, CAST(coalesce(sum(billed) FILTER (unpaid), 0) AS DECIMAL(22,2)) AS unpaid,
       count(*) FILTER (unbilled) AS unbilled_orders, CAST(coalesce(sum(goods) FILTER (unbilled), 0) AS DECIMAL(22,2)) AS unbilled,
       min(invoice_date) FILTER (unpaid) AS oldest_invoice
FROM orders WHERE unpaid OR unbilled GROUP BY 1, 2
