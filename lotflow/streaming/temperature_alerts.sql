-- Sensor readings whose payload temperature is strictly above 30 degrees.
-- include: sensor
SELECT msg_id, device_id, reading_ts, temperature FROM sensor WHERE temp_raw > 30
