-- Ten metrics per video and Pacific day, each event id counted once.
WITH e AS (
  SELECT DISTINCT event_id, video_id, event_type, event_ts, engaged, watch_seconds, revenue_usd
  FROM view_events WHERE video_id IS NOT NULL
), d AS (
  SELECT *, CAST(timezone('America/Los_Angeles', event_ts) AS DATE) AS day FROM e
)
SELECT video_id, day,
  CAST(COUNT(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
  CAST(COUNT(*) FILTER (WHERE event_type = 'view' AND engaged) AS BIGINT) AS engaged_views,
  CAST(floor(COALESCE(SUM(CAST(watch_seconds AS DECIMAL(18,6)))
        FILTER (WHERE event_type = 'view'), 0) / 60) AS BIGINT) AS minutes_watched,
  CAST(COALESCE(SUM(CAST(revenue_usd AS DECIMAL(18,6)))
        FILTER (WHERE event_type = 'view'), 0) AS DOUBLE) AS revenue_usd,
  CAST(COUNT(*) FILTER (WHERE event_type = 'like') AS BIGINT) AS likes,
  CAST(COUNT(*) FILTER (WHERE event_type = 'dislike') AS BIGINT) AS dislikes,
  CAST(COUNT(*) FILTER (WHERE event_type = 'share') AS BIGINT) AS shares,
  CAST(COUNT(*) FILTER (WHERE event_type = 'comment') AS BIGINT) AS comments,
  CAST(COUNT(*) FILTER (WHERE event_type = 'subscribe') AS BIGINT) AS subscribers_gained,
  CAST(COUNT(*) FILTER (WHERE event_type = 'unsubscribe') AS BIGINT) AS subscribers_lost
FROM d GROUP BY video_id, day
