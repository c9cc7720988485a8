, b AS (SELECT DISTINCT batch_id FROM fm WHERE batch_id IS NOT NULL)
, made AS (SELECT batch_id, coalesce(sum(qty), 0.0) AS made, min(event_date) AS mfg_date FROM fm WHERE batch_id IS NOT NULL GROUP BY batch_id)
, disp AS (SELECT batch_id, sum(qty) AS dispatched FROM fd WHERE batch_id IS NOT NULL GROUP BY batch_id)
, dsums AS (
  SELECT batch_id, stage_no, CAST(sum(event_date - DATE '1970-01-01') AS BIGINT) AS s, count(*) AS n
  FROM ev WHERE batch_id IS NOT NULL AND stage_no BETWEEN 2 AND 5 AND event_date IS NOT NULL GROUP BY batch_id, stage_no
)
, lags AS (
  SELECT b.batch_id,
    CASE WHEN d2.n > 0 AND d3.n > 0 THEN greatest((d3.s * d2.n - d2.s * d3.n) // (d2.n * d3.n), 0) ELSE 0 END AS transit_days,
    CASE WHEN d3.n > 0 AND d4.n > 0 THEN greatest((d4.s * d3.n - d3.s * d4.n) // (d3.n * d4.n), 0) ELSE 0 END AS holding_days,
    d2.s AS s2, d2.n AS n2d, d3.s AS s3, d3.n AS n3d, d4.s AS s4, d4.n AS n4d, d5.s AS s5, d5.n AS n5d
  FROM b
  LEFT JOIN dsums d2 ON d2.batch_id = b.batch_id AND d2.stage_no = 2
  LEFT JOIN dsums d3 ON d3.batch_id = b.batch_id AND d3.stage_no = 3
  LEFT JOIN dsums d4 ON d4.batch_id = b.batch_id AND d4.stage_no = 4
  LEFT JOIN dsums d5 ON d5.batch_id = b.batch_id AND d5.stage_no = 5
)
, rec AS (SELECT batch_id, sum(qty) AS received, max(event_date) AS latest_rr, count(*) AS n5 FROM rr WHERE batch_id IS NOT NULL GROUP BY batch_id)
, stk AS (SELECT batch_id, sum(stock) AS stock FROM rs WHERE batch_id IS NOT NULL GROUP BY batch_id)
, facts0 AS (
  SELECT b.batch_id, m.made, m.mfg_date, coalesce(d.dispatched, 0.0) AS dispatched, coalesce(r.received, 0.0) AS received,
         coalesce(s.stock, 0.0) AS stock, r.latest_rr, coalesce(r.n5, 0) AS n5, l.*
  FROM b JOIN made m USING (batch_id) LEFT JOIN disp d USING (batch_id) LEFT JOIN rec r USING (batch_id)
  LEFT JOIN stk s USING (batch_id) JOIN lags l USING (batch_id)
)
, facts AS (
  SELECT * EXCLUDE (batch_id_1), greatest(received - stock, 0.0) AS sales, sales / 15.0 AS daily, daily * 15.0 * 1.1 AS next_demand,
    CAST(CASE WHEN latest_rr IS NULL OR mfg_date IS NULL OR latest_rr - mfg_date = 0 THEN transit_days + holding_days + 5
         ELSE latest_rr - mfg_date END AS INTEGER) AS lead_days,
    CASE WHEN daily > 0 THEN stock / daily ELSE 0.0 END AS cover_days,
    cover_days - lead_days AS gap,
    CASE WHEN gap < 0 THEN 'HIGH' WHEN gap < 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk
  FROM (SELECT f.*, f.batch_id AS batch_id_1 FROM facts0 f)
)
, plan AS (
  SELECT batch_id, risk IN ('HIGH', 'MEDIUM') AS needed,
    CAST(greatest(trunc(next_demand - stock + next_demand * 0.2), 0) AS BIGINT) AS quantity,
    CAST(greatest(trunc(gap), 0) AS INTEGER) AS start_offset
  FROM facts
)
