-- Every batch re-planned under every scenario (as of 2025-07-01).
-- include: facts
, slow AS (
  SELECT DISTINCT batch_id FROM (
    SELECT batch_id, dealer, volume, avg(volume) OVER (PARTITION BY batch_id) AS mean_volume
    FROM (SELECT batch_id, dealer, coalesce(sum(qty), 0.0) AS volume FROM dd
          WHERE batch_id IS NOT NULL AND dealer IS NOT NULL GROUP BY batch_id, dealer))
  WHERE volume < 0.5 * mean_volume
)
, x AS (
  SELECT f.batch_id, s.scenario_id, 1 + coalesce(s.demand_change, 0.0) / 100 AS fct,
    CASE WHEN coalesce(s.remove_slow_dealers, FALSE) AND sl.batch_id IS NOT NULL THEN f.holding_days * 0.85
         ELSE CAST(f.holding_days AS DOUBLE) END AS hold,
    f.holding_days, f.lead_days, f.next_demand, f.daily, f.stock, coalesce(s.lead_time_change, 0) AS ltc,
    coalesce(s.use_constraints, FALSE) AS uc
  FROM facts f CROSS JOIN scenarios s LEFT JOIN slow sl USING (batch_id)
)
, y AS (
  SELECT *, greatest(1.0, lead_days - holding_days + hold + ltc) AS sim_lead, next_demand * fct AS sim_next, daily * fct AS sim_daily,
    CASE WHEN sim_daily > 0 THEN stock / sim_daily ELSE 0.0 END - sim_lead AS sim_gap,
    CAST(greatest(trunc(sim_next - stock + 0.2 * sim_next), 0) AS BIGINT) AS q
  FROM x
)
, z AS (
  SELECT *, CASE WHEN q > 0 AND q < 500 THEN 500 WHEN q > 500 THEN CAST(ceil(q / 100.0) * 100 AS BIGINT) ELSE q END AS lifted FROM y
)
SELECT batch_id, scenario_id, sim_next AS sim_next_demand, sim_lead AS sim_lead_days, sim_gap,
  CASE WHEN sim_gap < 0 THEN 'HIGH' WHEN sim_gap < 5 THEN 'MEDIUM' ELSE 'LOW' END AS sim_risk,
  CASE WHEN uc THEN least(lifted, 20000) ELSE q END AS sim_qty,
  CASE WHEN NOT uc THEN 'None' WHEN lifted > 20000 THEN 'Capped at Capacity (20000)'
       WHEN q > 0 AND q < 500 THEN 'Rounded to MOQ (500)' ELSE 'None' END AS constraint_msg,
  DATE '2025-07-01' + CAST(greatest(trunc(sim_gap), 0) AS INTEGER) AS start_date,
  holding_days - hold AS holding_saved
FROM z
