-- One log row per anomalous hop, logged at 2025-07-01 00:00:00, with a content-derived id.
-- include: chain_stops
SELECT sha256(batch_id || '|' || CAST(hop_no AS VARCHAR) || '|' || '2025-07-01 00:00:00') AS anomaly_id,
  batch_id, hop_no, 'Chain Analysis' AS dataset_name, 'Multiple' AS anomaly_type, 'HIGH' AS severity,
  hop AS stage, CAST(to_json({'hop': hop, 'days': days, 'tags': tags}) AS VARCHAR) AS explanation,
  TIMESTAMP '2025-07-01 00:00:00' AS logged_at
FROM flagged WHERE len(tags) > 0
