-- Per batch: whether to produce, how much and when (as of 2025-07-01).
-- include: facts
SELECT batch_id, needed, quantity, start_offset, DATE '2025-07-01' + start_offset AS start_date, start_offset = 0 AS immediate
FROM plan
