-- Items on hand at the start of the year that never sold.
WITH o AS (
    SELECT inventory_id, max(on_hand) AS on_hand FROM stock_opening
    WHERE inventory_id IS NOT NULL GROUP BY 1 HAVING max(on_hand) > 0
)
SELECT inventory_id, on_hand FROM o
WHERE NOT EXISTS (SELECT 1 FROM store_sales AS s WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND s.inventory_id = o.inventory_id)
