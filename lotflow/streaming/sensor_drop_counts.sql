-- Sensor messages the ingest drops, counted per reason.
, r AS (
  SELECT CASE WHEN topic IS NULL OR NOT (topic = 'supply_chain/sensors' OR starts_with(topic, 'supply_chain/sensors/')) THEN 'off_topic'
              WHEN NOT CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END THEN 'not_json_object' END AS drop_reason
  FROM sensor_messages
)
SELECT drop_reason, count(*) AS messages FROM r WHERE drop_reason IS NOT NULL GROUP BY drop_reason
