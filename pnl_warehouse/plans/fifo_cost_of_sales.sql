-- Overlap of each month's unit numbers with each batch's, per product.
WITH shelf AS (
    SELECT brand, trim(description, ' ') AS description, size, greatest(coalesce(sum(on_hand), 0), 0) AS q FROM stock_opening GROUP BY 1, 2, 3
), listed AS (
    SELECT brand, trim(description, ' ') AS description, size, max(purchase_price) AS price FROM price_list GROUP BY 1, 2, 3
), supply AS (
    SELECT s.brand, s.description, s.size, 0 AS stage, NULL AS d, l.price, s.q
    FROM shelf s LEFT JOIN listed l ON (s.brand, s.description, s.size) IS NOT DISTINCT FROM (l.brand, l.description, l.size)
    UNION ALL
    SELECT brand, trim(description, ' '), size, 1, receiving_date, purchase_price, sum(quantity) FROM purchase_lines
    WHERE dollars IS NOT NULL AND quantity > 0 GROUP BY ALL
), batches AS (
    SELECT *, sum(q) OVER (PARTITION BY brand, description, size ORDER BY stage, d NULLS LAST, price NULLS LAST) AS hi FROM supply
), months AS (
    SELECT brand, trim(description, ' ') AS description, size, CAST(date_trunc('month', sales_date) AS DATE) AS month,
           sum(sales_dollars) AS revenue, sum(sales_quantity) AS units
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY ALL
), sold AS (
    SELECT *, sum(units) OVER (PARTITION BY brand, description, size ORDER BY month NULLS LAST) AS hi FROM months
), used AS (
    SELECT s.*, b.price, greatest(least(s.hi, b.hi) - greatest(s.hi - s.units, b.hi - b.q), 0) AS n
    FROM sold s LEFT JOIN batches b
      ON coalesce(s.brand, -1) = coalesce(b.brand, -1) AND s.description IS NOT DISTINCT FROM b.description AND s.size IS NOT DISTINCT FROM b.size
)
SELECT brand, description, size, month, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(n AS DECIMAL(15,0)) * price), 0) AS DECIMAL(28,4)) AS fifo_cost,
       CAST(units - coalesce(sum(n) FILTER (price IS NOT NULL), 0) AS BIGINT) AS uncosted_units
FROM used GROUP BY brand, description, size, month, revenue, units
