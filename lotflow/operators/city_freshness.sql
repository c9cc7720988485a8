-- Per (batch, city): mean shelf-life days left on arrival at retailers (270-day life), truncated, graded.
-- include: facts
-- include: city
, x AS (
  SELECT batch_id, city, rn, 270 * rn - (rsum - rn * CAST(coalesce(mfg_date, DATE '2025-07-01') - DATE '1970-01-01' AS BIGINT)) AS num
  FROM cf WHERE rn > 0
)
, y AS (SELECT batch_id, city, CAST(CASE WHEN num >= 0 THEN num // rn ELSE -((-num) // rn) END AS INTEGER) AS avg_remaining_days FROM x)
SELECT batch_id, city, avg_remaining_days,
  CASE WHEN avg_remaining_days < 30 THEN 'Critical' WHEN avg_remaining_days < 90 THEN 'Warning' ELSE 'Fresh' END AS status
FROM y
