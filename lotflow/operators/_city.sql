, cev AS (SELECT * FROM ev WHERE batch_id IS NOT NULL AND city IS NOT NULL AND stage_no IN (3, 4, 5, 6))
, cf0 AS (
  SELECT batch_id, city,
    count(*) FILTER (WHERE stage_no = 5) AS rr_rows,
    coalesce(sum(qty) FILTER (WHERE stage_no = 5), 0.0) AS received,
    CAST(sum(event_date - DATE '1970-01-01') FILTER (WHERE stage_no = 5) AS BIGINT) AS rsum,
    count(event_date) FILTER (WHERE stage_no = 5) AS rn,
    CAST(sum(event_date - DATE '1970-01-01') FILTER (WHERE stage_no = 3) AS BIGINT) AS csum3,
    count(event_date) FILTER (WHERE stage_no = 3) AS cn3,
    CAST(sum(event_date - DATE '1970-01-01') FILTER (WHERE stage_no = 4) AS BIGINT) AS csum4,
    count(event_date) FILTER (WHERE stage_no = 4) AS cn4,
    coalesce(sum(stock) FILTER (WHERE stage_no = 6), 0.0) AS stock
  FROM cev GROUP BY batch_id, city
)
, cf AS (
  SELECT c.*, f.mfg_date,
    CAST(CASE WHEN cn3 > 0 AND cn4 > 0 THEN greatest((csum4 * cn3 - csum3 * cn4) // (cn3 * cn4), 0) ELSE f.holding_days END AS INTEGER) AS holding_days,
    NOT (cn3 > 0 AND cn4 > 0) AS from_batch
  FROM cf0 c JOIN facts f USING (batch_id) WHERE rr_rows > 0
)
, cv AS (
  SELECT batch_id, city, received, stock, greatest(received - stock, 0.0) AS sales, sales / 15.0 AS velocity,
    CASE WHEN received > 0 THEN sales / received ELSE 0.0 END AS sell_through,
    CASE WHEN sell_through >= 0.75 THEN 'High Velocity' WHEN sell_through <= 0.35 THEN 'High Shelf-Life Risk' ELSE 'Medium Velocity' END AS band,
    CAST(CASE WHEN sell_through >= 0.75 THEN 1.5 WHEN sell_through <= 0.35 THEN 0.4 ELSE 1.0 END AS DOUBLE) AS weight,
    CASE WHEN sell_through >= 0.75 THEN 15 WHEN sell_through <= 0.35 THEN 4 ELSE 10 END AS w10,
    CASE WHEN sell_through >= 0.75 THEN 'Immediate Start' WHEN sell_through <= 0.35 THEN 'Delay / Safe Date Only' ELSE 'Standard Window' END AS timing_rule,
    CASE WHEN sell_through >= 0.75 THEN 'Fast mover; prioritize dispatch.'
         WHEN sell_through <= 0.35 THEN 'Stagnant; Holding avg ' || holding_days || ' days.'
         ELSE 'Steady flow; maintain levels.' END AS note,
    velocity * weight AS score, holding_days
  FROM cf
)
