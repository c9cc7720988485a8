-- Per batch and stage 1-5: days of a 270-day life used by the stage's mean date (start: manufacture or 2025-07-01).
-- include: facts
, st AS (SELECT batch_id, CAST(coalesce(mfg_date, DATE '2025-07-01') - DATE '1970-01-01' AS BIGINT) AS start, * EXCLUDE (batch_id) FROM facts)
, u AS (
  SELECT batch_id, 1 AS stage_no, 'Factory' AS stage, 0 AS days FROM st
  UNION ALL SELECT batch_id, 2, 'Dispatch', CASE WHEN n2d > 0 THEN greatest((s2 - n2d * start) // n2d, 0) ELSE 0 END FROM st
  UNION ALL SELECT batch_id, 3, 'Dealer Rec.', CASE WHEN n3d > 0 THEN greatest((s3 - n3d * start) // n3d, 0) ELSE 0 END FROM st
  UNION ALL SELECT batch_id, 4, 'Dealer Push', CASE WHEN n4d > 0 THEN greatest((s4 - n4d * start) // n4d, 0) ELSE 0 END FROM st
  UNION ALL SELECT batch_id, 5, 'Retail Shelf', CASE WHEN n5d > 0 THEN greatest((s5 - n5d * start) // n5d, 0) ELSE 0 END FROM st
)
SELECT batch_id, stage_no, stage, CAST(days AS INTEGER) AS days_elapsed, round(least(100.0, days / 270.0 * 100.0), 1) AS pct_consumed FROM u
