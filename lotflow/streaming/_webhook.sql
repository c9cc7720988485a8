, hk AS (
  SELECT * FROM gps_webhooks
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 ELSE FALSE END
)
, hooks AS (
  SELECT hook_id, CAST(TRY_CAST(json_extract(body, '$.device.id') AS BIGINT) AS VARCHAR) AS device_id,
    json_extract_string(body, '$.device.name') AS name, json_extract_string(body, '$.device.status') AS status,
    received_at AS ts,
    TRY_CAST(json_extract(body, '$.position.latitude') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract(body, '$.position.longitude') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract(body, '$.position.speed') AS DOUBLE) AS speed,
    0.0 AS temperature, 0.0 AS humidity,
    TRY_CAST(json_extract(body, '$.position.attributes.batteryLevel') AS DOUBLE) AS battery_level
  FROM hk
)
