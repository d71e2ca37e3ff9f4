-- Stock items counted more than once in a snapshot.
WITH u AS (
    SELECT 'opening' AS snapshot, inventory_id, on_hand FROM stock_opening
    UNION ALL SELECT 'closing', inventory_id, on_hand FROM stock_closing
)
SELECT snapshot, inventory_id, count(*) AS row_count, count(DISTINCT on_hand) AS distinct_counts
FROM u WHERE inventory_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
