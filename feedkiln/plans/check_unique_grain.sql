-- Grain values of the raw video tables held by more than one row.
SELECT 'video_daily_raw' AS table_name, video_id, day, CAST(NULL AS VARCHAR) AS device_type,
       s3_run_ts, CAST(COUNT(*) AS BIGINT) AS n_records
FROM video_daily_raw GROUP BY video_id, day, s3_run_ts HAVING COUNT(*) > 1
UNION ALL
SELECT 'video_device_raw', video_id, day, deviceType, s3_run_ts, CAST(COUNT(*) AS BIGINT)
FROM video_device_raw GROUP BY video_id, day, deviceType, s3_run_ts HAVING COUNT(*) > 1
