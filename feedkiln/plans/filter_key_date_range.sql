-- Time-based staging rows of seed-list videos with activity_date in February 2024.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY video_id, day
    ORDER BY s3_run_ts DESC NULLS FIRST, wh_loaded_at DESC, views DESC NULLS LAST, engagedViews DESC NULLS LAST, estimatedMinutesWatched DESC NULLS LAST, estimatedRevenue DESC NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST, shares DESC NULLS LAST, subscribersGained DESC NULLS LAST, subscribersLost DESC NULLS LAST) AS rn
  FROM video_daily_raw
), staged AS (
  SELECT CAST(day AS DATE) AS activity_date, video_id,
         CAST(views AS INTEGER) AS views,
         CAST(engagedViews AS INTEGER) AS engaged_views,
         CAST(estimatedMinutesWatched AS INTEGER) AS minutes_watched,
         CAST(estimatedRevenue AS DECIMAL(10,2)) AS ad_revenue_usd,
         CAST(likes AS INTEGER) AS likes,
         CAST(dislikes AS INTEGER) AS dislikes,
         CAST(shares AS INTEGER) AS shares,
         CAST(subscribersGained AS INTEGER) AS subscribers_gained,
         CAST(subscribersLost AS INTEGER) AS subscribers_lost,
         s3_run_ts AS last_refreshed_utc
  FROM ranked WHERE rn = 1
)
SELECT * FROM staged
WHERE video_id IN (SELECT youtube_id FROM channel_videos)
  AND activity_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
