-- Dealer shipments on whose day the dealer still held an older, sellable batch of the same product.
-- include: header
-- include: alike
, batch AS (
  SELECT batch_id, h.product, h.mfg_date, h.mfg_date + s.shelf_life_days AS expires
  FROM hdr h JOIN shelf_days s USING (batch_id) WHERE h.product IS NOT NULL AND h.mfg_date IS NOT NULL
)
, moves AS (
  SELECT dealer, batch_id, event_date, CASE stage_no WHEN 3 THEN 1 ELSE -1 END * coalesce(qty, 0.0) AS qty
  FROM alike WHERE stage_no IN (3, 4) AND event_date IS NOT NULL
)
, sent AS (
  SELECT a.line_no, a.dealer, a.batch_id, b.product, a.event_date AS dispatch_date, b.mfg_date
  FROM alike a JOIN batch b USING (batch_id) WHERE a.stage_no = 4 AND a.dealer IS NOT NULL AND a.event_date IS NOT NULL
)
, held AS (
  SELECT s.*, b.batch_id AS older_batch_id, b.mfg_date AS older_date, sum(m.qty) AS older_units
  FROM sent s JOIN batch b ON b.product = s.product AND b.mfg_date < s.mfg_date AND b.expires >= s.dispatch_date
  JOIN moves m ON m.dealer = s.dealer AND m.batch_id = b.batch_id AND m.event_date <= s.dispatch_date
  GROUP BY ALL HAVING older_units > 0.000001
)
SELECT line_no, dealer, batch_id, product, dispatch_date, older_batch_id, older_units, CAST(mfg_date - older_date AS INTEGER) AS days_older
FROM held QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY older_date, older_batch_id) = 1
