, last_fd AS (
  SELECT batch_id, dealer, line_no AS dispatch_line_no, event_date AS dispatch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, dealer ORDER BY line_no DESC) AS rn
    FROM fd WHERE batch_id IS NOT NULL AND dealer IS NOT NULL) WHERE rn = 1
)
, dt0 AS (
  SELECT r.line_no, r.batch_id, r.dealer, r.event_date AS receipt_date, l.dispatch_line_no,
    CASE WHEN l.dispatch_date IS NOT NULL AND r.event_date IS NOT NULL
         THEN CASE WHEN r.event_date - l.dispatch_date < 0 THEN 0 ELSE r.event_date - l.dispatch_date END END AS transit_days
  FROM dr r LEFT JOIN last_fd l ON r.batch_id = l.batch_id AND r.dealer = l.dealer
  WHERE r.batch_id IS NOT NULL AND r.dealer IS NOT NULL
)
, dt AS (
  SELECT line_no, batch_id, dealer, receipt_date, dispatch_line_no, CAST(transit_days AS INTEGER) AS transit_days,
    CASE WHEN transit_days IS NULL THEN 'Unknown' WHEN transit_days > 7 THEN 'Delayed'
         WHEN transit_days <= 3 THEN 'Fast' ELSE 'Normal' END AS status
  FROM dt0
)
, last_dd AS (
  SELECT batch_id, retailer, line_no AS dispatch_line_no, event_date AS dispatch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, retailer ORDER BY line_no DESC) AS rn
    FROM dd WHERE batch_id IS NOT NULL AND retailer IS NOT NULL) WHERE rn = 1
)
, rt0 AS (
  SELECT r.line_no, r.batch_id, r.retailer, r.city, r.event_date AS receipt_date, l.dispatch_line_no,
    l.dispatch_date IS NOT NULL AND r.event_date IS NOT NULL AS known,
    CASE WHEN l.dispatch_date IS NOT NULL AND r.event_date IS NOT NULL
         THEN CASE WHEN r.event_date - l.dispatch_date < 0 THEN 0 ELSE r.event_date - l.dispatch_date END ELSE 0 END AS transit_days
  FROM rr r LEFT JOIN last_dd l ON r.batch_id = l.batch_id AND r.retailer = l.retailer
  WHERE r.batch_id IS NOT NULL AND r.retailer IS NOT NULL
)
, rt AS (
  SELECT line_no, batch_id, retailer, city, receipt_date, dispatch_line_no, CAST(transit_days AS INTEGER) AS transit_days,
    CASE WHEN NOT known THEN 'Unknown' WHEN transit_days > 5 THEN 'Delayed'
         WHEN transit_days <= 2 THEN 'Fast' ELSE 'Normal' END AS status
  FROM rt0
)
