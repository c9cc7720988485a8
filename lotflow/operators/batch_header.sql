-- Per batch, its first manufacturing row.
-- include: header
SELECT batch_id, line_no, product, category, location, mfg_date, mfg_qty FROM hdr
