, rwp AS (
  SELECT r.line_no AS rr_line_no, m.line_no AS fm_line_no, r.batch_id, r.retailer, m.product, r.event_date AS receipt_date, r.qty
  FROM rr r JOIN fm m ON r.batch_id = m.batch_id
)
, totals AS (
  SELECT retailer, product, sum(coalesce(qty, 0.0)) AS total_qty FROM rwp
  WHERE retailer IS NOT NULL AND product IS NOT NULL GROUP BY retailer, product
)
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY retailer ORDER BY total_qty DESC, product COLLATE "binary") AS d,
    row_number() OVER (PARTITION BY retailer ORDER BY total_qty, product COLLATE "binary" DESC) AS a,
    count(*) OVER (PARTITION BY retailer) AS n
  FROM totals
)
, ranking AS (
  SELECT retailer, 'top' AS list, CAST(d AS INTEGER) AS rank, product, total_qty FROM ranked WHERE d <= 5
  UNION ALL
  SELECT retailer, 'low', CAST(least(n, 5) - a + 1 AS INTEGER), product, total_qty FROM ranked WHERE a <= 5
)
