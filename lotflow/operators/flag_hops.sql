-- Hops with anomaly tags.
-- include: chain_stops
SELECT batch_id, hop_no, hop, days, tags, len(tags) > 0 AS is_anomaly FROM flagged
