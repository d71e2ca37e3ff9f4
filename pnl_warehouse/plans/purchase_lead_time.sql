-- Days from order to receipt per vendor over distinct orders.
WITH o AS (
    SELECT DISTINCT vendor_number, po_number, po_date, receiving_date
    FROM purchase_lines WHERE po_number IS NOT NULL AND po_date IS NOT NULL AND receiving_date IS NOT NULL
)
SELECT vendor_number, count(DISTINCT po_number) AS orders, avg(receiving_date - po_date) AS avg_lead_days,
       CAST(max(receiving_date - po_date) AS INTEGER) AS max_lead_days
FROM o GROUP BY 1
