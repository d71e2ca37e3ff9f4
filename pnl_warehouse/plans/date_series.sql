-- Every day of 2016 with its number of till lines, zero when none.
SELECT CAST(g.d AS DATE) AS day, CAST(count(s.sales_date) AS BIGINT) AS sales_lines
FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY) AS g(d)
LEFT JOIN store_sales AS s ON s.sales_date = CAST(g.d AS DATE)
GROUP BY 1
