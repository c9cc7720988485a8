-- Per (batch, retail city): velocity, sell-through, band, weight, timing rule, note and score.
-- include: facts
-- include: city
SELECT batch_id, city, received, stock, velocity, sell_through, band, weight, timing_rule, note, score, holding_days FROM cv
