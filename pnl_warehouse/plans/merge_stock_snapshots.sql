-- Latest known stock per item: the closing count wins over the opening one.
WITH c AS (
    SELECT inventory_id, max(on_hand) AS on_hand, max(end_date) AS as_of FROM stock_closing
    WHERE inventory_id IS NOT NULL GROUP BY 1
), o AS (
    SELECT inventory_id, max(on_hand) AS on_hand, max(start_date) AS as_of FROM stock_opening
    WHERE inventory_id IS NOT NULL GROUP BY 1
)
SELECT inventory_id, on_hand, as_of, 'closing' AS source FROM c
UNION ALL
SELECT inventory_id, on_hand, as_of, 'opening' FROM o WHERE inventory_id NOT IN (SELECT inventory_id FROM c)
