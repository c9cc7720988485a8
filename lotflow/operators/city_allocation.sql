-- Recommended quantity split over retail cities by velocity score, exact truncation, zeros kept.
-- include: facts
-- include: city
, a AS (
  SELECT c.*, p.quantity, sum(score) OVER (PARTITION BY c.batch_id) AS S,
    CAST(round(sales * 1000000) AS HUGEINT) * w10 AS part, sum(CAST(round(sales * 1000000) AS HUGEINT) * w10) OVER (PARTITION BY c.batch_id) AS P
  FROM cv c JOIN plan p USING (batch_id) WHERE p.quantity > 0
)
SELECT batch_id, city, round(velocity, 1) AS velocity, band, timing_rule, CAST((quantity * part) // P AS BIGINT) AS allocation_qty,
  round(score / S * 100, 1) AS share_pct, holding_days
FROM a WHERE S > 0
