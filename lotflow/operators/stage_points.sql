-- Map points per (stage, batch, city, qty), from the row with the highest line number.
-- include: geo
, p AS (
  SELECT *, row_number() OVER (PARTITION BY stage_no, batch_id, city, qty ORDER BY line_no DESC) AS rk FROM pts
)
SELECT stage_no, batch_id, city, qty, line_no, event_date, dealer, coalesce(klat, 20.5937) AS lat, coalesce(klon, 78.9629) AS lon,
  k IS NOT NULL AS geocoded
FROM p LEFT JOIN coords ON regexp_replace(lower(p.city), '[^a-z]', '', 'g') = coords.k WHERE rk = 1
