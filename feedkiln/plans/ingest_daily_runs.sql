-- Rows the run loader appends to the time-based raw table on a first run.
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
), loaded AS (SELECT * FROM status WHERE status = 'loaded' AND report = 'report-timebased'),
p AS (
  SELECT run_ts, report, video_id, fetched_at,
    json_extract_string(payload, '$.columnHeaders[*].name') AS names,
    CAST(json_extract(payload, '$.rows') AS JSON[]) AS rows
  FROM api_responses WHERE report = 'report-timebased' AND run_ts IN (SELECT run_stamp FROM loaded)
), e AS (
  SELECT run_ts, report, video_id, fetched_at, names,
    CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index, unnest(rows) AS row
  FROM p WHERE rows IS NOT NULL AND len(rows) > 0
), cells AS (
  SELECT *, CASE WHEN list_position(names, 'day') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'day') - 1) || ']') END AS j_day, CASE WHEN list_position(names, 'deviceType') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'deviceType') - 1) || ']') END AS j_deviceType, CASE WHEN list_position(names, 'views') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'views') - 1) || ']') END AS j_views, CASE WHEN list_position(names, 'engagedViews') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'engagedViews') - 1) || ']') END AS j_engagedViews, CASE WHEN list_position(names, 'estimatedMinutesWatched') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'estimatedMinutesWatched') - 1) || ']') END AS j_estimatedMinutesWatched, CASE WHEN list_position(names, 'estimatedRevenue') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'estimatedRevenue') - 1) || ']') END AS j_estimatedRevenue, CASE WHEN list_position(names, 'likes') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'likes') - 1) || ']') END AS j_likes, CASE WHEN list_position(names, 'dislikes') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'dislikes') - 1) || ']') END AS j_dislikes, CASE WHEN list_position(names, 'shares') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'shares') - 1) || ']') END AS j_shares, CASE WHEN list_position(names, 'comments') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'comments') - 1) || ']') END AS j_comments, CASE WHEN list_position(names, 'subscribersGained') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'subscribersGained') - 1) || ']') END AS j_subscribersGained, CASE WHEN list_position(names, 'subscribersLost') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'subscribersLost') - 1) || ']') END AS j_subscribersLost
  FROM e
), flags AS (
  SELECT run_ts,
    bool_and(j_comments IS NULL OR json_type(j_comments) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_comments,
    bool_and(j_dislikes IS NULL OR json_type(j_dislikes) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_dislikes,
    bool_and(j_engagedViews IS NULL OR json_type(j_engagedViews) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_engagedViews,
    bool_and(j_estimatedMinutesWatched IS NULL OR json_type(j_estimatedMinutesWatched) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_estimatedMinutesWatched,
    bool_and(j_estimatedRevenue IS NULL OR json_type(j_estimatedRevenue) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_estimatedRevenue,
    bool_and(j_likes IS NULL OR json_type(j_likes) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_likes,
    bool_and(j_shares IS NULL OR json_type(j_shares) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_shares,
    bool_and(j_subscribersGained IS NULL OR json_type(j_subscribersGained) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_subscribersGained,
    bool_and(j_subscribersLost IS NULL OR json_type(j_subscribersLost) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_subscribersLost,
    bool_and(j_views IS NULL OR json_type(j_views) IN ('NULL', 'BIGINT', 'UBIGINT')) AS int_views
  FROM cells GROUP BY run_ts
)
SELECT CASE WHEN f.int_comments OR json_type(c.j_comments) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_comments IS NULL THEN CASE WHEN json_type(c.j_comments) = 'NULL' THEN NULL ELSE json_extract_string(c.j_comments, '$') END
       ELSE CASE WHEN json_type(c.j_comments) = 'NULL' THEN NULL ELSE json_extract_string(c.j_comments, '$') END || '.0' END AS comments,
  CASE WHEN json_type(c.j_day) = 'NULL' THEN NULL ELSE json_extract_string(c.j_day, '$') END AS day,
  CASE WHEN f.int_dislikes OR json_type(c.j_dislikes) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_dislikes IS NULL THEN CASE WHEN json_type(c.j_dislikes) = 'NULL' THEN NULL ELSE json_extract_string(c.j_dislikes, '$') END
       ELSE CASE WHEN json_type(c.j_dislikes) = 'NULL' THEN NULL ELSE json_extract_string(c.j_dislikes, '$') END || '.0' END AS dislikes,
  CASE WHEN f.int_engagedViews OR json_type(c.j_engagedViews) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_engagedViews IS NULL THEN CASE WHEN json_type(c.j_engagedViews) = 'NULL' THEN NULL ELSE json_extract_string(c.j_engagedViews, '$') END
       ELSE CASE WHEN json_type(c.j_engagedViews) = 'NULL' THEN NULL ELSE json_extract_string(c.j_engagedViews, '$') END || '.0' END AS engagedViews,
  CASE WHEN f.int_estimatedMinutesWatched OR json_type(c.j_estimatedMinutesWatched) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_estimatedMinutesWatched IS NULL THEN CASE WHEN json_type(c.j_estimatedMinutesWatched) = 'NULL' THEN NULL ELSE json_extract_string(c.j_estimatedMinutesWatched, '$') END
       ELSE CASE WHEN json_type(c.j_estimatedMinutesWatched) = 'NULL' THEN NULL ELSE json_extract_string(c.j_estimatedMinutesWatched, '$') END || '.0' END AS estimatedMinutesWatched,
  CASE WHEN f.int_estimatedRevenue OR json_type(c.j_estimatedRevenue) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_estimatedRevenue IS NULL THEN CASE WHEN json_type(c.j_estimatedRevenue) = 'NULL' THEN NULL ELSE json_extract_string(c.j_estimatedRevenue, '$') END
       ELSE CASE WHEN json_type(c.j_estimatedRevenue) = 'NULL' THEN NULL ELSE json_extract_string(c.j_estimatedRevenue, '$') END || '.0' END AS estimatedRevenue,
  CASE WHEN f.int_likes OR json_type(c.j_likes) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_likes IS NULL THEN CASE WHEN json_type(c.j_likes) = 'NULL' THEN NULL ELSE json_extract_string(c.j_likes, '$') END
       ELSE CASE WHEN json_type(c.j_likes) = 'NULL' THEN NULL ELSE json_extract_string(c.j_likes, '$') END || '.0' END AS likes,
  CASE WHEN f.int_shares OR json_type(c.j_shares) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_shares IS NULL THEN CASE WHEN json_type(c.j_shares) = 'NULL' THEN NULL ELSE json_extract_string(c.j_shares, '$') END
       ELSE CASE WHEN json_type(c.j_shares) = 'NULL' THEN NULL ELSE json_extract_string(c.j_shares, '$') END || '.0' END AS shares,
  CASE WHEN f.int_subscribersGained OR json_type(c.j_subscribersGained) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_subscribersGained IS NULL THEN CASE WHEN json_type(c.j_subscribersGained) = 'NULL' THEN NULL ELSE json_extract_string(c.j_subscribersGained, '$') END
       ELSE CASE WHEN json_type(c.j_subscribersGained) = 'NULL' THEN NULL ELSE json_extract_string(c.j_subscribersGained, '$') END || '.0' END AS subscribersGained,
  CASE WHEN f.int_subscribersLost OR json_type(c.j_subscribersLost) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_subscribersLost IS NULL THEN CASE WHEN json_type(c.j_subscribersLost) = 'NULL' THEN NULL ELSE json_extract_string(c.j_subscribersLost, '$') END
       ELSE CASE WHEN json_type(c.j_subscribersLost) = 'NULL' THEN NULL ELSE json_extract_string(c.j_subscribersLost, '$') END || '.0' END AS subscribersLost,
  c.video_id,
  CASE WHEN f.int_views OR json_type(c.j_views) IN ('DOUBLE', 'NULL', 'VARCHAR') OR c.j_views IS NULL THEN CASE WHEN json_type(c.j_views) = 'NULL' THEN NULL ELSE json_extract_string(c.j_views, '$') END
       ELSE CASE WHEN json_type(c.j_views) = 'NULL' THEN NULL ELSE json_extract_string(c.j_views, '$') END || '.0' END AS views,
  (strptime(c.run_ts, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') AS s3_run_ts,
  TIMESTAMPTZ '2024-04-02 00:00:00+00' AS wh_loaded_at
FROM cells c JOIN flags f ON f.run_ts = c.run_ts
