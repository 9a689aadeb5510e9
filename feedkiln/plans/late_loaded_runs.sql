-- Runs loaded after a newer run of the same table, with the number of such newer runs.
WITH runs AS (
  SELECT 'video_daily_raw' AS table_name, s3_run_ts, MIN(wh_loaded_at) AS loaded_at
  FROM video_daily_raw WHERE s3_run_ts IS NOT NULL GROUP BY s3_run_ts
  UNION ALL
  SELECT 'video_device_raw', s3_run_ts, MIN(wh_loaded_at)
  FROM video_device_raw WHERE s3_run_ts IS NOT NULL GROUP BY s3_run_ts
)
SELECT r.table_name, r.s3_run_ts, r.loaded_at, CAST(COUNT(*) AS BIGINT) AS newer_runs_before
FROM runs r JOIN runs o
  ON o.table_name = r.table_name AND o.s3_run_ts > r.s3_run_ts AND o.loaded_at < r.loaded_at
GROUP BY r.table_name, r.s3_run_ts, r.loaded_at
