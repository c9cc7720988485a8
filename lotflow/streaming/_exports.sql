, pos0 AS (
  SELECT export_id, pulled_at,
    json_transform(positions_json, '[{"deviceId":"BIGINT","latitude":"DOUBLE","longitude":"DOUBLE","speed":"DOUBLE","attributes":{"temp":"DOUBLE","humidity":"DOUBLE","batteryLevel":"DOUBLE"}}]') AS arr
  FROM tracker_exports
)
, pos AS (SELECT export_id, pulled_at, unnest(range(1, len(arr) + 1)) AS position_no, unnest(arr) AS p FROM pos0)
, exports AS (
  SELECT export_id, CAST(position_no AS INTEGER) AS position_no, CAST(p.deviceId AS VARCHAR) AS device_id, pulled_at AS ts,
    p.latitude AS latitude, p.longitude AS longitude, p.speed AS speed,
    coalesce(p.attributes.temp, 0.0) AS temperature, coalesce(p.attributes.humidity, 0.0) AS humidity,
    coalesce(p.attributes.batteryLevel, 0.0) AS battery_level
  FROM pos
)
, dev0 AS (
  SELECT export_id, pulled_at, json_transform(devices_json, '[{"id":"BIGINT","name":"VARCHAR","status":"VARCHAR"}]') AS arr FROM tracker_exports
)
, devs AS (SELECT export_id, pulled_at, unnest(range(0, len(arr))) AS elem, unnest(arr) AS d FROM dev0)
