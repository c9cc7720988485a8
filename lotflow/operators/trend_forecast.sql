-- Per dealer with two or more months: least-squares line forecast for the next three month ends.
-- include: monthly
, fit AS (
  SELECT dealer, count(*) AS n, regr_intercept(qty, idx) AS a, regr_slope(qty, idx) AS b, max(period) AS last
  FROM series GROUP BY dealer HAVING count(*) >= 2
)
SELECT dealer, CAST(h AS INTEGER) AS h, last_day(last + to_months(CAST(h AS INTEGER))) AS period,
  CAST(greatest(trunc(a + b * (n - 1 + h)), 0) AS BIGINT) AS qty
FROM fit, range(1, 4) AS t(h)
