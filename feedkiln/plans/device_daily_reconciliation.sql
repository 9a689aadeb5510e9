-- Daily views of the time-based model against the sum over devices per video-day.
WITH d AS (
  SELECT video_id, CAST(day AS DATE) AS activity_date, CAST(views AS INTEGER) AS views
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id, day
          ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST, estimatedRevenue DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, shares DESC NULLS LAST, subscribersGained DESC NULLS LAST, subscribersLost DESC NULLS LAST) AS rn
        FROM video_daily_raw) WHERE rn = 1
), v AS (
  SELECT video_id, CAST(day AS DATE) AS activity_date, CAST(views AS INTEGER) AS views
  FROM (SELECT *, row_number() OVER (PARTITION BY video_id, day, deviceType
          ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, deviceType DESC NULLS LAST, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST) AS rn
        FROM video_device_raw) WHERE rn = 1
), dd AS (
  SELECT * FROM d WHERE video_id IS NOT NULL AND activity_date IS NOT NULL
), vv AS (
  SELECT video_id, activity_date, CAST(SUM(views) AS BIGINT) AS device_views
  FROM v WHERE video_id IS NOT NULL AND activity_date IS NOT NULL
  GROUP BY 1, 2
)
SELECT COALESCE(dd.video_id, vv.video_id) AS video_id,
       COALESCE(dd.activity_date, vv.activity_date) AS activity_date,
       dd.views AS daily_views, vv.device_views,
       CAST(dd.views AS BIGINT) - vv.device_views AS difference
FROM dd FULL OUTER JOIN vv
  ON dd.video_id = vv.video_id AND dd.activity_date = vv.activity_date
