, sums AS (
  SELECT dealer, last_day(event_date) AS period, sum(qty) AS qty FROM fd
  WHERE dealer IS NOT NULL AND event_date IS NOT NULL AND qty IS NOT NULL GROUP BY dealer, last_day(event_date)
)
, span AS (SELECT dealer, min(period) AS first, max(period) AS last FROM sums GROUP BY dealer)
, grid AS (
  SELECT dealer, last_day(first + to_months(CAST(i AS INTEGER))) AS period, CAST(i AS INTEGER) AS idx
  FROM span, range(0, datediff('month', first, last) + 1) AS t(i)
)
, series AS (SELECT g.dealer, g.period, g.idx, coalesce(s.qty, 0.0) AS qty FROM grid g LEFT JOIN sums s USING (dealer, period))
