-- Per retailer: its last seven snapshots with whole stock and sales units and their mean sales.
, s AS (
  SELECT retailer, line_no, event_date AS as_on_date, coalesce(stock, 0.0) AS stock, coalesce(qty, 0.0) AS received,
    row_number() OVER (PARTITION BY retailer ORDER BY event_date NULLS LAST, line_no) AS row_no,
    count(*) OVER (PARTITION BY retailer) AS n
  FROM rs WHERE retailer IS NOT NULL
)
, p AS (SELECT *, greatest(coalesce(lag(stock) OVER (PARTITION BY retailer ORDER BY row_no), stock) + received - stock, 0.0) AS sales FROM s)
, k AS (SELECT *, CAST(trunc(sales) AS BIGINT) AS sales_units FROM p WHERE row_no > n - 7)
SELECT retailer, CAST(row_no - greatest(n - 7, 0) AS INTEGER) AS position, as_on_date,
  CAST(trunc(stock) AS BIGINT) AS stock_units, sales_units, avg(sales_units) OVER (PARTITION BY retailer) AS avg_sales
FROM k
