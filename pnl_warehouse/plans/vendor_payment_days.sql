-- uses: latest_vendor_invoice
-- Days from invoice to payment per vendor, and unpaid orders.
SELECT vendor_number, count(*) AS orders, count(*) FILTER (WHERE pay_date IS NULL) AS unpaid,
       avg(pay_date - invoice_date) AS avg_days_to_pay, CAST(max(pay_date - invoice_date) AS INTEGER) AS max_days_to_pay
FROM latest_vendor_invoice GROUP BY 1
