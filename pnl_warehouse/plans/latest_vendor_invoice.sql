-- One invoice per purchase order: the latest issued one.
WITH r AS (
    SELECT *, trim(vendor_name, ' ') AS vn,
           row_number() OVER (PARTITION BY po_number
                              ORDER BY pay_date DESC NULLS LAST, invoice_date DESC NULLS LAST, freight DESC NULLS LAST,
                                       dollars DESC NULLS LAST, quantity DESC NULLS LAST, vendor_number ASC NULLS FIRST,
                                       trim(vendor_name, ' ') ASC NULLS FIRST) AS rn
    FROM vendor_invoices WHERE po_number IS NOT NULL
)
SELECT po_number, vendor_number, vn AS vendor_name, invoice_date, pay_date, quantity, dollars, freight
FROM r WHERE rn = 1
