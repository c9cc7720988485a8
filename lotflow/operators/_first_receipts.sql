, first_rr AS (
  SELECT batch_id, retailer, qty, qty_junk FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS rn,
      CASE WHEN regexp_matches(qty_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN '' ELSE qty_text END AS qty_junk
    FROM rr WHERE batch_id IS NOT NULL)
  WHERE rn = 1 AND retailer IS NOT NULL AND qty IS NOT NULL
)
, keyed AS (
  SELECT batch_id, retailer, qty, qty_junk, count(*) OVER (PARTITION BY retailer, qty, qty_junk) AS candidates FROM first_rr
)
, linked_rs AS (
  SELECT rs.* , FALSE AS linked, 0 AS candidates FROM rs WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT s.stage, s.stage_no, s.line_no, k.batch_id, s.dealer, s.retailer, s.city, s.product, s.category,
         s.event_date, s.qty, s.stock, s.qty_text, k.batch_id IS NOT NULL AS linked, coalesce(k.candidates, 0) AS candidates
  FROM rs s LEFT JOIN keyed k ON s.retailer = k.retailer AND s.qty = k.qty
    AND CASE WHEN regexp_matches(s.qty_text, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN '' ELSE s.qty_text END = k.qty_junk
  WHERE s.batch_id IS NULL
)
