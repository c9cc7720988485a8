-- Per (batch, dealer, receiving city): shipped quantity vs mean retailer transit.
-- include: transits
, last_rt AS (
  SELECT batch_id, retailer, city, transit_days FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, retailer ORDER BY line_no DESC) AS rn FROM rt) WHERE rn = 1
)
, g AS (
  SELECT d.batch_id, d.dealer, l.city, sum(coalesce(d.qty, 0.0)) AS sales, avg(l.transit_days) AS mt
  FROM dd d JOIN last_rt l ON d.batch_id = l.batch_id AND d.retailer = l.retailer
  WHERE d.dealer IS NOT NULL GROUP BY d.batch_id, d.dealer, l.city
)
SELECT batch_id, dealer, city, sales, round(mt, 1) AS avg_transit,
  CASE WHEN mt <= 2 AND sales > 100 THEN 'Low Transit → High Sales (Optimal)'
       WHEN mt <= 2 THEN 'Low Transit → Low Sales (Demand Issue)'
       WHEN sales > 100 THEN 'High Transit → High Sales (Strong Demand)'
       ELSE 'High Transit → Low Sales (Logistics Issue)' END AS insight
FROM g
