-- Per (batch, retailer): velocity, sell-through, performance band, weight and score.
-- include: facts
-- include: retail
SELECT batch_id, retailer, velocity, sell_through, band, weight, score FROM rv
