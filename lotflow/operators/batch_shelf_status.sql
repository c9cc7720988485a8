-- Per batch: shelf life, days used to its latest retail receipt, days left and status.
-- include: header
, latest AS (SELECT batch_id, max(event_date) AS latest FROM rr WHERE batch_id IS NOT NULL GROUP BY batch_id)
, e AS (
  SELECT s.batch_id, s.shelf_life_days,
    CASE WHEN l.latest IS NULL OR h.mfg_date IS NULL OR l.latest - h.mfg_date < 0 THEN 0 ELSE l.latest - h.mfg_date END AS elapsed
  FROM shelf_days s JOIN hdr h USING (batch_id) LEFT JOIN latest l USING (batch_id)
)
SELECT batch_id, shelf_life_days, CAST(elapsed AS INTEGER) AS elapsed_days,
  CAST(shelf_life_days - elapsed AS INTEGER) AS remaining_days,
  CASE WHEN shelf_life_days - elapsed < 0 THEN 'EXPIRED' WHEN shelf_life_days - elapsed < 0.2 * shelf_life_days THEN 'Critical'
       WHEN shelf_life_days - elapsed < 0.5 * shelf_life_days THEN 'Moderate' ELSE 'Fresh' END AS status
FROM e
