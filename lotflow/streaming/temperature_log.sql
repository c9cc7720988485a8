-- Temperature readings of each device and hour, those delivered again counted once.
-- include: sensor
, once AS (
  SELECT DISTINCT s.device_id, s.reading_ts, m.payload, s.temp_raw FROM sensor s JOIN sensor_messages m USING (msg_id)
  WHERE s.device_id IS NOT NULL AND s.temp_raw IS NOT NULL
)
SELECT device_id, date_trunc('hour', reading_ts) AS hour, count(*) AS readings, min(temp_raw) AS min_temp,
  round(avg(temp_raw), 6) AS avg_temp, max(temp_raw) AS max_temp, count(*) FILTER (WHERE temp_raw > 30) AS too_warm
FROM once GROUP BY ALL
