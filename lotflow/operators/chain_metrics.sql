-- Per batch: mean and max transit, mean shelf time and number of manufacturing chains.
, later AS (
  SELECT batch_id, stage_no, event_date FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, stage_no ORDER BY line_no) AS rn
    FROM ev WHERE stage_no >= 2 AND batch_id IS NOT NULL)
  WHERE rn = 1
)
, members AS (
  SELECT line_no AS start_line_no, batch_id, 1 AS stage_no, event_date FROM fm WHERE batch_id IS NOT NULL
  UNION ALL
  SELECT f.line_no, f.batch_id, l.stage_no, l.event_date FROM fm f JOIN later l USING (batch_id)
)
, seq AS (
  SELECT *, lag(event_date) OVER (PARTITION BY start_line_no ORDER BY stage_no) AS prev_date,
         row_number() OVER (PARTITION BY start_line_no ORDER BY stage_no) AS pos
  FROM members
)
, hop AS (
  SELECT *, prev_date IS NULL OR event_date IS NULL AS unknown,
         CASE WHEN prev_date IS NULL OR event_date IS NULL THEN 0 ELSE event_date - prev_date END AS d
  FROM seq WHERE pos > 1
)
, chains AS (
SELECT m.batch_id, m.start_line_no,
       CAST(count(h.pos) AS INTEGER) AS hop_count,
       CAST(coalesce(sum(CASE WHEN h.stage_no <> 6 THEN h.d END), 0) AS INTEGER) AS total_transit_days,
       CAST(coalesce(sum(CASE WHEN h.stage_no = 6 THEN h.d END), 0) AS INTEGER) AS total_shelf_days,
       CAST(count(CASE WHEN h.unknown THEN 1 END) AS INTEGER) AS unknown_hops
FROM (SELECT DISTINCT start_line_no, batch_id FROM members) m LEFT JOIN hop h USING (start_line_no)
GROUP BY m.batch_id, m.start_line_no
)
SELECT batch_id, avg(total_transit_days) AS avg_transit_days, CAST(max(total_transit_days) AS INTEGER) AS max_transit_days,
       avg(total_shelf_days) AS avg_shelf_days, count(*) AS chain_count
FROM chains GROUP BY batch_id
