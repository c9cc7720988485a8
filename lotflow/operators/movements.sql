-- Edges between every point of stage s and stage s + 1 of a batch (dealers must agree from stages 2 and 3).
-- include: geo
SELECT a.stage_no AS from_stage_no, a.line_no AS from_line_no, b.line_no AS to_line_no, a.batch_id,
  a.city AS from_city, b.city AS to_city, CAST(coalesce(b.event_date - a.event_date, 0) AS INTEGER) AS transit_days
FROM pts a JOIN pts b ON a.batch_id = b.batch_id AND b.stage_no = a.stage_no + 1
WHERE NOT (a.stage_no IN (2, 3) AND a.dealer IS NOT NULL AND b.dealer IS NOT NULL AND a.dealer <> b.dealer)
