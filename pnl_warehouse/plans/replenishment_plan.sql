-- Units to reorder per stock item, each day's recent sales summed directly.
WITH b AS (
    SELECT * FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0 AND inventory_id IS NOT NULL
), lead AS (
    SELECT inventory_id, CAST(greatest(max(receiving_date - po_date), 1) AS INTEGER) AS lead_days FROM b
    WHERE receiving_date IS NOT NULL AND po_date IS NOT NULL GROUP BY 1
), last AS (
    SELECT inventory_id, vendor_number FROM b WHERE vendor_number IS NOT NULL AND receiving_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY receiving_date DESC, vendor_number) = 1
), open AS (
    SELECT inventory_id, sum(quantity) AS units FROM b WHERE po_date <= DATE '2016-12-31' AND receiving_date > DATE '2016-12-31' GROUP BY 1
), sold AS (
    SELECT inventory_id, sales_date, sum(sales_quantity) AS units FROM store_sales
    WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND year(sales_date) = 2016 GROUP BY 1, 2
), need AS (
    SELECT inventory_id, max(units) AS needed FROM (
        SELECT a.inventory_id, a.sales_date, sum(b.units) AS units
        FROM sold a JOIN lead l USING (inventory_id)
        JOIN sold b ON a.inventory_id = b.inventory_id AND b.sales_date BETWEEN a.sales_date - l.lead_days + 1 AND a.sales_date
        GROUP BY 1, 2) GROUP BY 1
), stock AS (
    SELECT inventory_id, greatest(coalesce(sum(on_hand), 0), 0) AS on_hand FROM stock_closing GROUP BY 1
), plan AS (
    SELECT inventory_id, vendor_number, CAST(lead_days AS INTEGER) AS lead_days, CAST(needed AS BIGINT) AS needed,
           CAST(coalesce(on_hand, 0) AS BIGINT) AS on_hand, CAST(coalesce(open.units, 0) AS BIGINT) AS on_order
    FROM lead JOIN need USING (inventory_id) LEFT JOIN last USING (inventory_id) LEFT JOIN open USING (inventory_id) LEFT JOIN stock USING (inventory_id)
)
SELECT *, needed - on_hand - on_order AS order_units FROM plan WHERE needed - on_hand - on_order > 0
