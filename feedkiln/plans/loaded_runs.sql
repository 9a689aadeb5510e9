-- Runs held by each raw video table with row counts and load times.
SELECT 'video_daily_raw' AS table_name, s3_run_ts, CAST(COUNT(*) AS BIGINT) AS n_rows,
       MIN(wh_loaded_at) AS first_loaded_at, MAX(wh_loaded_at) AS last_loaded_at
FROM video_daily_raw GROUP BY s3_run_ts
UNION ALL
SELECT 'video_device_raw', s3_run_ts, CAST(COUNT(*) AS BIGINT), MIN(wh_loaded_at),
       MAX(wh_loaded_at)
FROM video_device_raw GROUP BY s3_run_ts
