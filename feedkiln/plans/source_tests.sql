-- Every declared test of the video feed with its failures and status.
WITH d AS (
  SELECT video_id, CAST(day AS DATE) AS activity_date FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, day
      ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST, estimatedRevenue DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, shares DESC NULLS LAST, subscribersGained DESC NULLS LAST, subscribersLost DESC NULLS LAST) AS rn FROM video_daily_raw)
  WHERE rn = 1
), v AS (
  SELECT video_id, CAST(day AS DATE) AS activity_date FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, day, deviceType
      ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, deviceType DESC NULLS LAST, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST) AS rn FROM video_device_raw)
  WHERE rn = 1
), rowtests AS (
  SELECT 'not_null' AS test_name, 'video_daily_raw' AS table_name, 'day' AS column_name,
         COUNT(*) FILTER (WHERE day IS NULL) AS failures FROM video_daily_raw
  UNION ALL SELECT 'not_null', 'video_daily_raw', 'video_id',
         COUNT(*) FILTER (WHERE video_id IS NULL) FROM video_daily_raw
  UNION ALL SELECT 'not_null', 'video_device_raw', 'day',
         COUNT(*) FILTER (WHERE day IS NULL) FROM video_device_raw
  UNION ALL SELECT 'not_null', 'video_device_raw', 'video_id',
         COUNT(*) FILTER (WHERE video_id IS NULL) FROM video_device_raw
  UNION ALL SELECT 'not_null', 'video_device_raw', 'deviceType',
         COUNT(*) FILTER (WHERE deviceType IS NULL) FROM video_device_raw
  UNION ALL SELECT 'not_null', 'stg_daily_video', 'video_id',
         COUNT(*) FILTER (WHERE video_id IS NULL) FROM d
  UNION ALL SELECT 'not_null', 'stg_daily_video', 'activity_date',
         COUNT(*) FILTER (WHERE activity_date IS NULL) FROM d
  UNION ALL SELECT 'not_null', 'stg_daily_video_devicetype', 'video_id',
         COUNT(*) FILTER (WHERE video_id IS NULL) FROM v
  UNION ALL SELECT 'not_null', 'stg_daily_video_devicetype', 'activity_date',
         COUNT(*) FILTER (WHERE activity_date IS NULL) FROM v
  UNION ALL SELECT 'accepted_values', 'video_device_raw', 'deviceType',
         COUNT(DISTINCT deviceType) FILTER (WHERE deviceType NOT IN
           ('DESKTOP', 'GAME_CONSOLE', 'MOBILE', 'TABLET', 'TV', 'UNKNOWN_PLATFORM'))
         FROM video_device_raw
), fresh AS (
  SELECT table_name,
         CAST(epoch(TIMESTAMPTZ '2024-03-29 12:00:00+00') - epoch(m) AS BIGINT) AS age
  FROM (SELECT 'video_daily_raw' AS table_name, MAX(s3_run_ts) AS m FROM video_daily_raw
        UNION ALL SELECT 'video_device_raw', MAX(s3_run_ts) FROM video_device_raw)
)
SELECT test_name, table_name, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status
FROM rowtests
UNION ALL
SELECT 'freshness', table_name, CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
       CASE WHEN age IS NULL THEN 'error' WHEN age <= 259200 THEN 'pass'
            WHEN age <= 604800 THEN 'warn' ELSE 'error' END
FROM fresh
