-- Each dealer's first fifty factory dispatches in file order.
, r AS (SELECT *, row_number() OVER (PARTITION BY dealer ORDER BY line_no) AS rk FROM fd WHERE dealer IS NOT NULL)
SELECT dealer, CAST(rk AS INTEGER) AS rank, line_no, event_date AS dispatch_date, coalesce(qty, 0.0) AS qty, category
FROM r WHERE rk <= 50
