-- Videos with rows in earlier runs but none in the newest run of each raw table.
WITH src AS (
  SELECT 'video_daily_raw' AS table_name, video_id, day, s3_run_ts FROM video_daily_raw
  UNION ALL
  SELECT 'video_device_raw', video_id, day, s3_run_ts FROM video_device_raw
), s AS (
  SELECT * FROM src WHERE video_id IS NOT NULL AND s3_run_ts IS NOT NULL
), newest AS (
  SELECT table_name, MAX(s3_run_ts) AS n FROM s GROUP BY table_name
), per_video AS (
  SELECT table_name, video_id, MAX(s3_run_ts) AS last_run FROM s GROUP BY 1, 2
)
SELECT p.table_name, p.video_id, p.last_run,
       CAST((SELECT COUNT(DISTINCT s.day) FROM s WHERE s.table_name = p.table_name
             AND s.video_id = p.video_id AND s.s3_run_ts = p.last_run) AS BIGINT)
         AS n_days_last_run
FROM per_video p JOIN newest n ON p.table_name = n.table_name
WHERE p.last_run < n.n
