-- Every party that a batch reached, with what it got, passed on and still has.
-- include: first_receipts
-- include: alike
, stock_rows AS (
  SELECT l.batch_id, a.* EXCLUDE (batch_id) FROM alike a JOIN linked_rs l USING (line_no)
  WHERE a.stage_no = 6 AND l.batch_id IS NOT NULL AND l.candidates <= 1
)
, moved AS (SELECT * FROM alike WHERE stage_no BETWEEN 2 AND 5 AND batch_id IS NOT NULL)
, named AS (
  SELECT batch_id, 'dealer' AS role, dealer AS party, stage_no, line_no, event_date, coalesce(qty, 0.0) AS qty, stock FROM moved
  UNION ALL SELECT batch_id, 'retailer', retailer, stage_no, line_no, event_date, coalesce(qty, 0.0), stock FROM moved
  UNION ALL SELECT batch_id, 'retailer', retailer, stage_no, line_no, event_date, 0.0, stock FROM stock_rows
)
, latest AS (
  SELECT batch_id, party, stock AS on_shelf FROM named
  WHERE stage_no = 6 AND event_date IS NOT NULL AND stock IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY batch_id, party ORDER BY event_date DESC, line_no DESC) = 1
)
, sums AS (
  SELECT batch_id, role, party, min(event_date) AS first_date,
    coalesce(sum(qty) FILTER (WHERE stage_no = CASE role WHEN 'dealer' THEN 2 ELSE 4 END), 0.0) AS sent,
    coalesce(sum(qty) FILTER (WHERE stage_no = CASE role WHEN 'dealer' THEN 3 ELSE 5 END), 0.0) AS received,
    CASE role WHEN 'dealer' THEN coalesce(sum(qty) FILTER (WHERE stage_no = 4), 0.0) END AS passed_on
  FROM named WHERE party IS NOT NULL GROUP BY batch_id, role, party
)
SELECT s.batch_id, s.role, s.party, s.sent, s.received, s.passed_on,
  CASE s.role WHEN 'dealer' THEN greatest(greatest(s.sent, s.received) - s.passed_on, 0.0)
    ELSE coalesce(l.on_shelf, greatest(s.sent, s.received)) END AS to_recover, s.first_date
FROM sums s LEFT JOIN latest l ON s.role = 'retailer' AND l.batch_id = s.batch_id AND l.party = s.party
