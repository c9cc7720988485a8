-- Latest name, status and time per device over webhooks and exports (exports win ties, then higher ids).
-- include: webhook
-- include: exports
, u AS (
  SELECT device_id, name, status, ts AS time, 1 AS src, hook_id AS src_id, 0 AS elem FROM hooks WHERE device_id IS NOT NULL
  UNION ALL
  SELECT CAST(d.id AS VARCHAR), coalesce(d.name, 'Unknown'), coalesce(d.status, 'offline'), pulled_at, 2, export_id, elem FROM devs
)
, r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY time DESC, src DESC, src_id DESC, elem DESC) AS rk FROM u)
SELECT device_id, name, status, time AS last_update FROM r WHERE rk = 1
