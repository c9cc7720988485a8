-- Per dealer: mean gap between dated factory dispatches and the expected next date.
, g AS (SELECT dealer, count(event_date) AS n, min(event_date) AS first, max(event_date) AS last FROM fd WHERE dealer IS NOT NULL GROUP BY dealer)
SELECT dealer, n AS dated_dispatches,
  CASE WHEN n >= 2 THEN (last - first) / (n - 1) END AS avg_gap_days,
  CASE WHEN n >= 2 THEN last + CAST(floor((last - first) / (n - 1)) AS INTEGER) END AS expected_date,
  CASE WHEN n >= 2 THEN 'OK' ELSE 'Insufficient History' END AS status
FROM g
