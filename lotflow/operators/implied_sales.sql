-- Per retailer: sales implied between consecutive stock snapshots (date order, nulls last, then line).
, s AS (
  SELECT retailer, line_no, event_date AS as_on_date, coalesce(stock, 0.0) AS stock, coalesce(qty, 0.0) AS received,
    row_number() OVER (PARTITION BY retailer ORDER BY event_date NULLS LAST, line_no) AS row_no
  FROM rs WHERE retailer IS NOT NULL
)
, p AS (SELECT *, coalesce(lag(stock) OVER (PARTITION BY retailer ORDER BY row_no), stock) AS prev FROM s)
SELECT retailer, row_no, line_no, as_on_date, stock, received, greatest(prev + received - stock, 0.0) AS sales FROM p
