-- Recommended quantity under MOQ 500, lot 100 and capacity 20000.
-- include: facts
, c AS (
  SELECT batch_id, quantity,
    CASE WHEN quantity > 0 AND quantity < 500 THEN 500 WHEN quantity > 500 THEN CAST(ceil(quantity / 100.0) * 100 AS BIGINT)
         ELSE quantity END AS lifted
  FROM plan
)
SELECT batch_id, quantity, CASE WHEN lifted > 20000 THEN 20000 ELSE lifted END AS constrained,
  CASE WHEN lifted > 20000 THEN 'Capped at Capacity (20000)' WHEN quantity > 0 AND quantity < 500 THEN 'Rounded to MOQ (500)'
       ELSE 'None' END AS message
FROM c
