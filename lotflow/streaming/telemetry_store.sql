-- The readings of sensors (1), webhooks (2) and exports (3) in one table.
-- include: sensor
-- include: webhook
-- include: exports
SELECT 1 AS feed, msg_id AS source_id, 1 AS position_no, device_id, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM sensor
UNION ALL SELECT 2, hook_id, 1, device_id, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM hooks
UNION ALL SELECT 3, export_id, position_no, device_id, ts, latitude, longitude, speed, temperature, humidity, battery_level FROM exports
