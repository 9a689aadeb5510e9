-- Raw video text that a strict integer, amount or date cast would reject.
WITH cells AS (
  SELECT 'video_daily_raw' AS table_name, u.column_name, u.value, u.kind
  FROM video_daily_raw,
  LATERAL (VALUES ('views', views, 'int'), ('engagedViews', engagedViews, 'int'),
                  ('estimatedMinutesWatched', estimatedMinutesWatched, 'int'),
                  ('likes', likes, 'int'), ('dislikes', dislikes, 'int'),
                  ('shares', shares, 'int'), ('comments', comments, 'int'),
                  ('subscribersGained', subscribersGained, 'int'),
                  ('subscribersLost', subscribersLost, 'int'),
                  ('estimatedRevenue', estimatedRevenue, 'money'),
                  ('day', day, 'date')) AS u(column_name, value, kind)
  UNION ALL
  SELECT 'video_device_raw', u.column_name, u.value, u.kind
  FROM video_device_raw,
  LATERAL (VALUES ('views', views, 'int'), ('engagedViews', engagedViews, 'int'),
                  ('estimatedMinutesWatched', estimatedMinutesWatched, 'int'),
                  ('day', day, 'date')) AS u(column_name, value, kind)
), judged AS (
  SELECT *, CASE
    WHEN value IS NULL THEN FALSE
    WHEN kind = 'int' THEN NOT (regexp_full_match(value, '[+-]?[0-9]+')
                                AND TRY_CAST(value AS BIGINT) BETWEEN -2147483648 AND 2147483647)
    WHEN kind = 'money' THEN NOT (regexp_full_match(value, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                                  AND abs(round(TRY_CAST(value AS DOUBLE), 2)) < 100000000)
    ELSE NOT (regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              AND TRY_STRPTIME(value, '%Y-%m-%d') IS NOT NULL)
  END AS bad
  FROM cells
)
SELECT table_name, column_name, value, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM judged WHERE bad GROUP BY table_name, column_name, value
