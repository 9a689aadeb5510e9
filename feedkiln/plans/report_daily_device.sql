-- Views, engaged views and minutes per video, Pacific day and normalised device.
WITH e AS (
  SELECT DISTINCT event_id, video_id, device_type, event_ts, engaged, watch_seconds
  FROM view_events WHERE video_id IS NOT NULL AND event_type = 'view'
), d AS (
  SELECT *, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS day,
         CASE WHEN upper(trim(device_type)) IN
              ('DESKTOP', 'GAME_CONSOLE', 'MOBILE', 'TABLET', 'TV', 'UNKNOWN_PLATFORM')
              THEN upper(trim(device_type)) ELSE 'UNKNOWN_PLATFORM' END AS device
  FROM e
)
SELECT video_id, day, device AS device_type,
  CAST(COUNT(*) AS BIGINT) AS views,
  CAST(COUNT(*) FILTER (WHERE engaged) AS BIGINT) AS engaged_views,
  CAST(floor(COALESCE(SUM(CAST(watch_seconds AS DECIMAL(18,6))), 0) / 60) AS BIGINT)
    AS minutes_watched
FROM d GROUP BY video_id, day, device
