-- Per batch with anomalies: count and 'hop: tag, tag; hop: tag' in hop order.
-- include: chain_stops
SELECT batch_id, CAST(count(*) AS INTEGER) AS anomaly_count,
       string_agg(hop || ': ' || array_to_string(tags, ', '), '; ' ORDER BY hop_no) AS digest
FROM flagged WHERE len(tags) > 0 GROUP BY batch_id
