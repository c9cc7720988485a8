-- Per batch: lock date (manufacture + trunc(0.2 x lead) days) and whether it is locked on 2025-07-01.
-- include: facts
SELECT batch_id, mfg_date + CAST(trunc(0.2 * lead_days) AS INTEGER) AS lock_date,
  coalesce(DATE '2025-07-01' >= mfg_date + CAST(trunc(0.2 * lead_days) AS INTEGER), FALSE) AS locked
FROM facts
