-- Per (batch, start stage s): date span, distinct locations and position over stages s and s + 1.
-- include: geo
, names AS (
  SELECT * FROM (VALUES (1, 'Factory Manufacturing'), (2, 'Factory Dispatch'), (3, 'Dealer Receipt'),
                        (4, 'Dealer Dispatch'), (5, 'Retailer Receipt'), (6, 'Retailer Stock')) AS t(stage_no, name)
)
, starts AS (SELECT DISTINCT batch_id, s FROM pts, range(1, 6) AS t(s) WHERE stage_no = s OR stage_no = s + 1)
, agg AS (
  SELECT st.batch_id, st.s, min(p.event_date) AS first_date, max(p.event_date) AS last_date,
    count(DISTINCT (p.stage_no, p.city, p.qty)) AS location_count,
    count(*) FILTER (WHERE p.stage_no = st.s + 1) AS next_n,
    arg_min(p.city, p.line_no) FILTER (WHERE p.stage_no = st.s) AS first_city
  FROM starts st JOIN pts p ON p.batch_id = st.batch_id AND p.stage_no IN (st.s, st.s + 1)
  GROUP BY st.batch_id, st.s
)
SELECT batch_id, CAST(s AS INTEGER) AS start_stage_no, first_date, last_date,
  CAST(coalesce(last_date - first_date, 0) AS INTEGER) AS span_days, CAST(location_count AS INTEGER) AS location_count,
  CASE WHEN next_n > 0 THEN next_n || ' Locations (' || n2.name || ')' ELSE first_city || ' (' || n1.name || ')' END AS position
FROM agg JOIN names n1 ON n1.stage_no = agg.s JOIN names n2 ON n2.stage_no = agg.s + 1
