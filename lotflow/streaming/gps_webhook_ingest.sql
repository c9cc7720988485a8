-- Non-empty JSON-object webhook bodies as device fields and position readings.
-- include: webhook
SELECT * FROM hooks
