-- Sensor messages on topic with a JSON-object payload, as telemetry readings.
-- include: sensor
SELECT msg_id, device_id, reading_ts, ts, temperature, humidity, latitude, longitude, speed, battery_level FROM sensor
