-- Recommended quantity split over retailers by performance score, exact truncation, zeros dropped.
-- include: facts
-- include: retail
, a AS (
  SELECT r.*, p.quantity, sum(score) OVER (PARTITION BY r.batch_id) AS S,
    CAST(round(sales * 1000000) AS HUGEINT) * w10 AS part, sum(CAST(round(sales * 1000000) AS HUGEINT) * w10) OVER (PARTITION BY r.batch_id) AS P
  FROM rv r JOIN plan p USING (batch_id) WHERE p.quantity > 0
)
SELECT batch_id, retailer, round(velocity, 1) AS velocity, band, CAST((quantity * part) // P AS BIGINT) AS allocation_qty,
  round(score / S * 100, 1) AS share_pct
FROM a WHERE S > 0 AND (quantity * part) // P > 0
