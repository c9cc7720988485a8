-- Dealers whose volume in a batch is below half the batch's mean dealer volume.
, v AS (SELECT batch_id, dealer, coalesce(sum(qty), 0.0) AS volume FROM dd WHERE batch_id IS NOT NULL AND dealer IS NOT NULL GROUP BY batch_id, dealer)
, m AS (SELECT *, avg(volume) OVER (PARTITION BY batch_id) AS mean_volume FROM v)
SELECT batch_id, dealer, volume, mean_volume FROM m WHERE volume < 0.5 * mean_volume
