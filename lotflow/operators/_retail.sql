, rp0 AS (
  SELECT batch_id, retailer, coalesce(sum(qty) FILTER (WHERE stage_no = 5), 0.0) AS received,
         coalesce(sum(stock) FILTER (WHERE stage_no = 6), 0.0) AS stock
  FROM ev WHERE stage_no IN (5, 6) AND batch_id IS NOT NULL AND retailer IS NOT NULL GROUP BY batch_id, retailer
)
, rp AS (SELECT r.* FROM rp0 r JOIN facts f USING (batch_id) WHERE f.n5 > 0)
, rv AS (
  SELECT batch_id, retailer, greatest(received - stock, 0.0) AS sales, sales / 15.0 AS velocity,
    CASE WHEN received > 0 THEN sales / received ELSE 0.0 END AS sell_through,
    CASE WHEN sell_through >= 0.70 THEN 'High Perf / Low Risk' WHEN sell_through <= 0.30 THEN 'Low Perf / High Risk' ELSE 'Stable' END AS band,
    CAST(CASE WHEN sell_through >= 0.70 THEN 1.5 WHEN sell_through <= 0.30 THEN 0.3 ELSE 1.0 END AS DOUBLE) AS weight,
    CASE WHEN sell_through >= 0.70 THEN 15 WHEN sell_through <= 0.30 THEN 3 ELSE 10 END AS w10,
    velocity * weight AS score
  FROM rp
)
