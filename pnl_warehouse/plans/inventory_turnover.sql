-- Units sold against average stock held, per product.
WITH u AS (
    SELECT brand, trim(description, ' ') AS description, size, sales_quantity AS sold, NULL::INTEGER AS beg, NULL::INTEGER AS en
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0
    UNION ALL SELECT brand, trim(description, ' '), size, NULL, on_hand, NULL FROM stock_opening
    UNION ALL SELECT brand, trim(description, ' '), size, NULL, NULL, on_hand FROM stock_closing
), t AS (
    SELECT brand, description, size, coalesce(sum(sold), 0) AS s, coalesce(sum(beg), 0) AS b, coalesce(sum(en), 0) AS e
    FROM u GROUP BY 1, 2, 3
)
SELECT brand, description, size, CAST(s AS BIGINT) AS units_sold, CAST(b AS BIGINT) AS opening_units,
       CAST(e AS BIGINT) AS closing_units, CAST(b + e AS DOUBLE) / 2 AS avg_stock,
       CASE WHEN b + e > 0 THEN CAST(s AS DOUBLE) / (CAST(b + e AS DOUBLE) / 2) END AS turns
FROM t
