-- Units and items counted per store at the start and end of the year.
WITH u AS (
    SELECT store, 'o' AS snap, inventory_id, on_hand FROM stock_opening
    UNION ALL SELECT store, 'c', inventory_id, on_hand FROM stock_closing
), t AS (
    SELECT store,
           coalesce(sum(on_hand) FILTER (WHERE snap = 'o'), 0) AS ou,
           coalesce(sum(on_hand) FILTER (WHERE snap = 'c'), 0) AS cu,
           count(DISTINCT inventory_id) FILTER (WHERE snap = 'o') AS oi,
           count(DISTINCT inventory_id) FILTER (WHERE snap = 'c') AS ci
    FROM u GROUP BY 1
)
SELECT store, CAST(ou AS BIGINT) AS opening_units, CAST(cu AS BIGINT) AS closing_units, CAST(cu - ou AS BIGINT) AS change,
       oi AS opening_items, ci AS closing_items
FROM t
