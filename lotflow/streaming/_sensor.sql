, sm AS (
  SELECT * FROM sensor_messages
  WHERE (topic = 'supply_chain/sensors' OR starts_with(topic, 'supply_chain/sensors/'))
    AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END
)
, sensor AS (
  SELECT msg_id,
    coalesce(json_extract_string(payload, '$.device_id'),
             CASE WHEN len(string_split(topic, '/')) > 2 THEN string_split(topic, '/')[-1] END) AS device_id,
    coalesce(TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP), received_at) AS reading_ts,
    received_at AS ts,
    coalesce(TRY_CAST(json_extract_string(payload, '$.temperature') AS DOUBLE), TRY_CAST(json_extract_string(payload, '$.temp') AS DOUBLE)) AS temp_raw,
    coalesce(temp_raw, 0.0) AS temperature,
    coalesce(TRY_CAST(json_extract_string(payload, '$.humidity') AS DOUBLE), 0.0) AS humidity,
    0.0 AS latitude, 0.0 AS longitude, 0.0 AS speed, 0.0 AS battery_level
  FROM sm
)
