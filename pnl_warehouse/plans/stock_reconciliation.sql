-- Opening plus 2016 receipts minus 2016 sales against closing, per stock item.
WITH u AS (
    SELECT inventory_id, on_hand AS o, 0 AS r, 0 AS s, 0 AS c FROM stock_opening
    UNION ALL SELECT inventory_id, 0, 0, 0, on_hand FROM stock_closing
    UNION ALL SELECT inventory_id, 0,
           CASE WHEN dollars IS NOT NULL AND quantity > 0 AND receiving_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' THEN quantity ELSE 0 END, 0, 0
    FROM purchase_lines
    UNION ALL SELECT inventory_id, 0, 0,
           CASE WHEN sales_dollars IS NOT NULL AND sales_quantity > 0 AND sales_date BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' THEN sales_quantity ELSE 0 END, 0
    FROM store_sales
), t AS (
    SELECT inventory_id, coalesce(sum(o), 0) AS o, coalesce(sum(r), 0) AS r, coalesce(sum(s), 0) AS s, coalesce(sum(c), 0) AS c
    FROM u WHERE inventory_id IS NOT NULL GROUP BY 1
)
SELECT inventory_id, CAST(o AS BIGINT) AS opening, CAST(r AS BIGINT) AS received, CAST(s AS BIGINT) AS sold,
       CAST(c AS BIGINT) AS closing, CAST(o + r - s - c AS BIGINT) AS shrink
FROM t
