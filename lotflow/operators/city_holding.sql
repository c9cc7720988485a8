-- Per (batch, retail city): dealer holding days within the city, else the batch figure.
-- include: facts
-- include: city
SELECT batch_id, city, holding_days, from_batch FROM cf
