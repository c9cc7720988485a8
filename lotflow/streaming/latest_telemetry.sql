-- Newest reading per device across sensor (1), webhook (2) and export (3) feeds.
-- include: sensor
-- include: webhook
-- include: exports
, u AS (
  SELECT device_id, 1 AS feed, msg_id AS id, 0 AS position_no, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM sensor
  UNION ALL SELECT device_id, 2, hook_id, 0, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM hooks
  UNION ALL SELECT device_id, 3, export_id, position_no, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM exports
)
, r AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, feed DESC, id DESC, position_no DESC) AS rk
        FROM u WHERE device_id IS NOT NULL)
SELECT device_id, feed, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM r WHERE rk = 1
