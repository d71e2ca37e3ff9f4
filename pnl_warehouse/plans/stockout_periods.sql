-- Balance of every item on every day of 2016, then the spans without stock.
WITH items AS (
    SELECT inventory_id FROM stock_opening UNION SELECT inventory_id FROM purchase_lines UNION SELECT inventory_id FROM store_sales
), moves AS (
    SELECT inventory_id, DATE '2015-12-31' AS d, coalesce(on_hand, 0) AS q FROM stock_opening
    UNION ALL SELECT inventory_id, receiving_date, quantity FROM purchase_lines
    WHERE dollars IS NOT NULL AND quantity > 0 AND year(receiving_date) = 2016
    UNION ALL SELECT inventory_id, sales_date, -sales_quantity FROM store_sales
    WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 AND year(sales_date) = 2016
), daily AS (
    SELECT inventory_id, d, sum(q) AS q FROM moves GROUP BY 1, 2
), days AS (
    SELECT i.inventory_id, CAST(r.d AS DATE) AS d, coalesce(m.q, 0) AS q
    FROM items i CROSS JOIN range(DATE '2015-12-31', DATE '2017-01-01', INTERVAL 1 DAY) r(d)
    LEFT JOIN daily m ON m.inventory_id = i.inventory_id AND m.d = r.d
    WHERE i.inventory_id IS NOT NULL
), balance AS (
    SELECT inventory_id, d, sum(q) OVER (PARTITION BY inventory_id ORDER BY d) AS b FROM days
), stretch AS (
    SELECT *, count(*) FILTER (b > 0) OVER (PARTITION BY inventory_id ORDER BY d) AS restocked FROM balance
)
SELECT inventory_id, min(d) AS from_date, max(d) AS to_date, CAST(count(*) AS INTEGER) AS days, CAST(min(b) AS BIGINT) AS lowest_balance
FROM stretch WHERE b <= 0 AND restocked > 0 GROUP BY inventory_id, restocked
