-- Per manufactured batch: made, earliest date, product, dispatched and what is left.
-- include: header
-- include: facts
SELECT f.batch_id, h.product, h.category, f.mfg_date, f.made, f.dispatched, greatest(f.made - f.dispatched, 0.0) AS factory_remaining
FROM facts f JOIN hdr h USING (batch_id)
