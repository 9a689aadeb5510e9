-- Latest row per (video_id, day, deviceType) of the device raw table, cast and renamed.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, day, deviceType
    ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, deviceType DESC NULLS LAST, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST) AS rn
  FROM video_device_raw
)
SELECT CAST(day AS DATE) AS activity_date, video_id, deviceType AS device_type,
       CAST(views AS INTEGER) AS views,
       CAST(engagedViews AS INTEGER) AS engaged_views,
       CAST(estimatedMinutesWatched AS INTEGER) AS minutes_watched,
       s3_run_ts AS last_refreshed_utc
FROM ranked WHERE rn = 1
