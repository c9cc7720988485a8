-- Per batch, hops between the first rows of its dated stages in date order.
-- include: chain_stops
SELECT batch_id, hop_no, from_stage, to_stage, hop, days FROM hops
