-- Receipt history of each ranked product of each retailer, in date order.
-- include: products
, h AS (SELECT w.* FROM rwp w JOIN (SELECT DISTINCT retailer, product FROM ranking) k USING (retailer, product))
SELECT retailer, product,
  CAST(row_number() OVER (PARTITION BY retailer, product ORDER BY receipt_date NULLS LAST, rr_line_no, fm_line_no) AS INTEGER) AS seq_no,
  receipt_date, CAST(trunc(coalesce(qty, 0.0)) AS BIGINT) AS qty, batch_id
FROM h
