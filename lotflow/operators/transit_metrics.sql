-- Per batch: mean dealer and retailer transit over matched receipts, else 0.
-- include: transits
, u AS (
  SELECT batch_id, CASE WHEN status <> 'Unknown' THEN transit_days END AS d, NULL::INTEGER AS r FROM dt
  UNION ALL
  SELECT batch_id, NULL, CASE WHEN status <> 'Unknown' THEN transit_days END FROM rt
)
SELECT batch_id, coalesce(round(avg(d), 1), 0.0) AS avg_dealer_transit, coalesce(round(avg(r), 1), 0.0) AS avg_retailer_transit
FROM u GROUP BY batch_id
