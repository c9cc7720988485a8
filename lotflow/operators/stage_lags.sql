-- Per batch: floor of mean-date differences (transit, holding), with a risk flag.
-- include: facts
SELECT batch_id, CAST(transit_days AS INTEGER) AS transit_days, CAST(holding_days AS INTEGER) AS holding_days,
  CASE WHEN transit_days > 7 THEN 'High Risk' ELSE 'Normal' END AS transit_risk
FROM facts
