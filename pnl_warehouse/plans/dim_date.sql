-- Calendar of 2016 plus every other day a sales or purchase date uses.
WITH d AS (
    SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS t(g)
    UNION SELECT sales_date FROM store_sales WHERE sales_date IS NOT NULL
    UNION SELECT po_date FROM purchase_lines WHERE po_date IS NOT NULL
    UNION SELECT receiving_date FROM purchase_lines WHERE receiving_date IS NOT NULL
    UNION SELECT invoice_date FROM purchase_lines WHERE invoice_date IS NOT NULL
    UNION SELECT pay_date FROM purchase_lines WHERE pay_date IS NOT NULL
)
SELECT d AS date_key, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(month(d) AS INTEGER) AS month, CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(dayofweek(d) AS INTEGER) AS day_of_week
FROM d
