-- Per batch: lead time, days of cover, their gap and the replenishment risk.
-- include: facts
SELECT batch_id, lead_days, cover_days, gap, risk FROM facts
