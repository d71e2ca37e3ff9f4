-- Revenue, units, litres and excise per product class.
WITH c AS (
    SELECT classification, sum(sales_dollars) AS revenue, sum(sales_quantity) AS units,
           sum(CASE WHEN volume IS NOT NULL THEN CAST(volume AS BIGINT) * sales_quantity END) AS ml,
           sum(excise_tax) AS excise
    FROM store_sales WHERE sales_dollars IS NOT NULL AND sales_quantity > 0 GROUP BY 1
)
SELECT classification, CAST(revenue AS DECIMAL(22,2)) AS revenue, CAST(units AS BIGINT) AS units,
       CAST(CAST(ml AS DECIMAL(38,0)) * 0.001 AS DECIMAL(24,3)) AS litres,
       CAST(excise AS DECIMAL(22,4)) AS excise,
       CASE WHEN revenue > 0 AND excise IS NOT NULL THEN CAST(excise AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS excise_pct
FROM c
