-- include: first_receipts
, lev AS (
  SELECT stage_no, line_no, batch_id, event_date FROM ev WHERE stage_no < 6 AND batch_id IS NOT NULL
  UNION ALL
  SELECT stage_no, line_no, batch_id, event_date FROM linked_rs WHERE batch_id IS NOT NULL
)
, firsts AS (
  SELECT batch_id, stage_no, event_date FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, stage_no ORDER BY line_no) AS rn FROM lev)
  WHERE rn = 1 AND event_date IS NOT NULL
)
, names AS (
  SELECT * FROM (VALUES (1, 'Factory Manufacturing'), (2, 'Factory Dispatch'), (3, 'Dealer Receipt'),
                        (4, 'Dealer Dispatch'), (5, 'Retailer Receipt'), (6, 'Retailer Stock')) AS t(stage_no, name)
)
, ordered AS (
  SELECT f.batch_id, n.name, f.event_date,
         row_number() OVER (PARTITION BY f.batch_id ORDER BY f.event_date, f.stage_no) AS pos,
         count(*) OVER (PARTITION BY f.batch_id) AS n_stops
  FROM firsts f JOIN names n USING (stage_no)
)
, hops AS (
  SELECT a.batch_id, CAST(a.pos AS INTEGER) AS hop_no, a.name AS from_stage, b.name AS to_stage,
         CASE WHEN b.name = 'Retailer Stock' THEN 'Shelf Life (Stock Age)' ELSE a.name || ' → ' || b.name END AS hop,
         CAST(b.event_date - a.event_date AS INTEGER) AS days
  FROM ordered a JOIN ordered b ON a.batch_id = b.batch_id AND b.pos = a.pos + 1
  UNION ALL
  SELECT batch_id, 1, name, NULL, name || ' (Start)', 0 FROM ordered WHERE n_stops = 1
)
, flagged AS (
  SELECT *,
    list_filter([
      CASE WHEN to_stage IS NOT NULL AND to_stage <> 'Retailer Stock' AND days > 7 THEN 'Transit-Time Anomaly' END,
      CASE WHEN to_stage = 'Retailer Stock' AND days > 30 THEN 'Expired/Stagnant Stock' END,
      CASE WHEN to_stage IS NOT NULL AND days < 0 THEN 'Data Consistency Anomaly' END], lambda x: x IS NOT NULL) AS tags
  FROM hops
)
