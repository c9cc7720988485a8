-- Per batch: received, stock, sales, daily and next-period demand.
-- include: facts
SELECT batch_id, received, stock, sales, daily, next_demand FROM facts
