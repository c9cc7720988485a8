-- Units sent to and received by each party of a batch, where both sides differ or one has no rows.
-- include: alike
, sides AS (
  SELECT CASE WHEN stage_no <= 3 THEN 'dealer' ELSE 'retailer' END AS leg, batch_id,
    CASE WHEN stage_no <= 3 THEN dealer ELSE retailer END AS party, stage_no IN (2, 4) AS is_dispatch, coalesce(qty, 0.0) AS qty
  FROM alike WHERE stage_no BETWEEN 2 AND 5 AND batch_id IS NOT NULL
)
, sums AS (
  SELECT leg, batch_id, party, coalesce(sum(qty) FILTER (WHERE is_dispatch), 0.0) AS sent,
    coalesce(sum(qty) FILTER (WHERE NOT is_dispatch), 0.0) AS received, received - sent AS difference,
    count(*) FILTER (WHERE is_dispatch) AS n_sent, count(*) FILTER (WHERE NOT is_dispatch) AS n_received
  FROM sides WHERE party IS NOT NULL GROUP BY leg, batch_id, party
)
SELECT leg, batch_id, party, sent, received, difference,
  CASE WHEN n_received = 0 THEN 'Not received' WHEN n_sent = 0 THEN 'Not sent' WHEN difference < 0 THEN 'Short' ELSE 'Over' END AS kind
FROM sums WHERE n_received = 0 OR n_sent = 0 OR abs(difference) > 0.000001
