-- Revenue and excise by month of sale against purchase spend by month of receipt.
WITH s AS (
    SELECT CAST(date_trunc('month', sales_date) AS DATE) AS month, sum(sales_dollars) AS r, sum(excise_tax) AS x,
           sum(sales_quantity) AS u
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1
), b AS (
    SELECT CAST(date_trunc('month', receiving_date) AS DATE) AS month, sum(dollars) AS c, sum(quantity) AS q
    FROM purchase_lines WHERE dollars IS NOT NULL AND quantity > 0 GROUP BY 1
)
SELECT coalesce(s.month, b.month) AS month,
       CAST(coalesce(r, 0) AS DECIMAL(24,2)) AS revenue, CAST(coalesce(x, 0) AS DECIMAL(26,4)) AS excise,
       CAST(coalesce(c, 0) AS DECIMAL(24,2)) AS purchase_spend,
       CAST(coalesce(r, 0) - coalesce(c, 0) - coalesce(x, 0) AS DECIMAL(26,4)) AS net,
       CAST(coalesce(u, 0) AS BIGINT) AS units_sold, CAST(coalesce(q, 0) AS BIGINT) AS units_received
FROM s FULL OUTER JOIN b ON s.month IS NOT DISTINCT FROM b.month
