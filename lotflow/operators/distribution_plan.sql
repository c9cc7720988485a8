-- Recommended quantity split over past (city, dealer, retailer) routes by volume share, half-to-even.
-- include: facts
, routes AS (
  SELECT batch_id, city, dealer, retailer, coalesce(sum(qty), 0.0) AS volume FROM dd
  WHERE batch_id IS NOT NULL AND city IS NOT NULL AND dealer IS NOT NULL AND retailer IS NOT NULL
  GROUP BY batch_id, city, dealer, retailer
)
, r AS (SELECT r.*, p.quantity, sum(volume) OVER (PARTITION BY r.batch_id) AS total FROM routes r JOIN plan p USING (batch_id) WHERE p.quantity > 0)
, s AS (SELECT *, volume / total AS share FROM r WHERE total > 0)
SELECT batch_id, city, dealer, retailer, round(share * 100, 2) AS share_pct, CAST(round_even(share * quantity, 0) AS BIGINT) AS allocated
FROM s WHERE CAST(round_even(share * quantity, 0) AS BIGINT) <> 0
