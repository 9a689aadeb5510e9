-- Fetched runs whose stamp the target raw table does not hold.
WITH runs AS (
  SELECT report, run_ts AS run_stamp, (strptime(run_ts, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') AS run_time,
         CASE report WHEN 'report-timebased' THEN 'video_daily_raw' ELSE 'video_device_raw' END AS target_table,
         CAST(COUNT(*) AS BIGINT) AS n_requests
  FROM api_responses GROUP BY report, run_ts
), held AS (
  SELECT DISTINCT 'video_daily_raw' AS target_table, date_trunc('second', s3_run_ts) AS s3_run_ts
  FROM video_daily_raw WHERE s3_run_ts IS NOT NULL
  UNION
  SELECT DISTINCT 'video_device_raw', date_trunc('second', s3_run_ts) FROM video_device_raw
  WHERE s3_run_ts IS NOT NULL
)
SELECT report, run_time AS run_ts, n_requests FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.target_table = r.target_table AND h.s3_run_ts = r.run_time)
