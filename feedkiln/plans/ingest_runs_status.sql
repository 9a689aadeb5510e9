-- Outcome of each fetched run for the run loader on a first run.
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
), names AS (
  SELECT DISTINCT report, run_ts AS run_stamp,
    unnest(json_extract_string(payload, '$.columnHeaders[*].name')) AS column_name
  FROM api_responses
), bad AS (
  SELECT DISTINCT report, run_stamp FROM names
  WHERE (report = 'report-timebased' AND column_name NOT IN ('comments', 'day', 'dislikes', 'engagedViews', 'estimatedMinutesWatched', 'estimatedRevenue', 'likes', 'shares', 'subscribersGained', 'subscribersLost', 'video_id', 'views'))
     OR (report = 'report-devicetype' AND column_name NOT IN ('day', 'deviceType', 'engagedViews', 'estimatedMinutesWatched', 'video_id', 'views'))
), nrows AS (
  SELECT report, run_ts AS run_stamp,
    SUM(COALESCE(len(CAST(json_extract(payload, '$.rows') AS JSON[])), 0)) AS n_rows
  FROM api_responses GROUP BY 1, 2
), status AS (
  SELECT r.report, r.run_time AS run_ts, r.run_stamp, r.target_table,
    CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.target_table = r.target_table AND h.s3_run_ts = r.run_time)
           THEN 'skipped'
         WHEN EXISTS (SELECT 1 FROM bad b WHERE b.report = r.report AND b.run_stamp = r.run_stamp)
           THEN 'rejected' ELSE 'loaded' END AS status,
    r.n_requests, n.n_rows
  FROM runs r LEFT JOIN nrows n ON n.report = r.report AND n.run_stamp = r.run_stamp
)
SELECT report, run_ts, target_table, status, n_requests,
  CAST(CASE WHEN status = 'loaded' THEN COALESCE(n_rows, 0) ELSE 0 END AS BIGINT) AS rows_loaded
FROM status
