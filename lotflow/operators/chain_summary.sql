-- Per batch: hop count, total days, fastest and slowest hop (ties to the lower hop number).
-- include: chain_stops
SELECT batch_id, CAST(count(*) AS INTEGER) AS hop_count, CAST(sum(days) AS INTEGER) AS total_days,
       arg_min(hop, days * 100 + hop_no) AS fastest_hop, CAST(min(days) AS INTEGER) AS fastest_days,
       arg_max(hop, days * 100 - hop_no) AS slowest_hop, CAST(max(days) AS INTEGER) AS slowest_days
FROM hops GROUP BY batch_id
