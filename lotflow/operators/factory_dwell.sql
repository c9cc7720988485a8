-- Per factory dispatch: days since manufacture, floored at 0, 0 if unknown.
-- include: header
SELECT d.line_no, d.batch_id, d.dealer, d.city, d.qty, d.event_date AS dispatch_date,
  CAST(CASE WHEN d.event_date IS NULL OR h.mfg_date IS NULL OR d.event_date - h.mfg_date < 0 THEN 0
            ELSE d.event_date - h.mfg_date END AS INTEGER) AS days_held
FROM fd d LEFT JOIN hdr h USING (batch_id) WHERE d.batch_id IS NOT NULL
