-- Age of the newest run stamp of each raw video table at 2024-03-29 12:00:00 UTC.
WITH m AS (
  SELECT 'video_daily_raw' AS table_name, MAX(s3_run_ts) AS max_loaded_at FROM video_daily_raw
  UNION ALL
  SELECT 'video_device_raw', MAX(s3_run_ts) FROM video_device_raw
), a AS (
  SELECT table_name, max_loaded_at,
         CAST(epoch(TIMESTAMPTZ '2024-03-29 12:00:00+00') - epoch(max_loaded_at) AS BIGINT)
           AS age_seconds
  FROM m
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error'
            WHEN age_seconds <= 259200 THEN 'pass'
            WHEN age_seconds <= 604800 THEN 'warn'
            ELSE 'error' END AS status
FROM a
