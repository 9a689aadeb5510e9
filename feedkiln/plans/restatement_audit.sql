-- Restatements per video-day: runs, first and last run and views, distinct view texts.
WITH r AS (
  SELECT * FROM video_daily_raw WHERE video_id IS NOT NULL AND s3_run_ts IS NOT NULL
), firsts AS (
  SELECT video_id, day, views AS first_views FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, day
      ORDER BY s3_run_ts ASC, wh_loaded_at DESC, views DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
), lasts AS (
  SELECT video_id, day, views AS last_views FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, day
      ORDER BY s3_run_ts DESC, wh_loaded_at DESC, views DESC NULLS LAST) AS rn FROM r) WHERE rn = 1
), agg AS (
  SELECT video_id, day, CAST(COUNT(DISTINCT s3_run_ts) AS BIGINT) AS n_runs,
         MIN(s3_run_ts) AS first_run, MAX(s3_run_ts) AS last_run,
         CAST(COUNT(DISTINCT views) AS BIGINT) AS n_view_texts
  FROM r GROUP BY video_id, day
)
SELECT agg.video_id, agg.day, n_runs, first_run, last_run, first_views, last_views, n_view_texts
FROM agg
JOIN firsts ON agg.video_id = firsts.video_id AND agg.day IS NOT DISTINCT FROM firsts.day
JOIN lasts ON agg.video_id = lasts.video_id AND agg.day IS NOT DISTINCT FROM lasts.day
