-- Per manufactured batch: earliest three factory dispatches, dealer receipts and retailer receipts as event lines.
-- include: facts
, e AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.batch_id, e.stage_no ORDER BY e.event_date NULLS LAST, e.line_no) AS rk
  FROM ev e JOIN b USING (batch_id) WHERE e.stage_no IN (2, 3, 5)
)
SELECT batch_id, stage_no, CAST(rk AS INTEGER) AS rank,
  coalesce(qty_text, 'None') || ' units'
  || CASE WHEN (CASE WHEN stage_no = 5 THEN retailer ELSE dealer END) IS NOT NULL
          THEN ' (' || (CASE WHEN stage_no = 5 THEN retailer ELSE dealer END) || ')' ELSE '' END
  || ' on ' || coalesce(strftime(event_date, '%Y-%m-%d'), 'Unknown') AS event
FROM e WHERE rk <= 3
UNION ALL
SELECT b.batch_id, s.stage_no, 1, 'No data recorded.'
FROM b CROSS JOIN (VALUES (2), (3), (5)) AS s(stage_no)
WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.batch_id = b.batch_id AND ev.stage_no = s.stage_no)
