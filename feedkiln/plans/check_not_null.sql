-- Null counts of the declared not-null columns of the raw video tables.
SELECT 'video_daily_raw' AS table_name, 'day' AS column_name,
       CAST(COUNT(*) FILTER (WHERE day IS NULL) AS BIGINT) AS failures FROM video_daily_raw
UNION ALL SELECT 'video_daily_raw', 'video_id',
       CAST(COUNT(*) FILTER (WHERE video_id IS NULL) AS BIGINT) FROM video_daily_raw
UNION ALL SELECT 'video_device_raw', 'day',
       CAST(COUNT(*) FILTER (WHERE day IS NULL) AS BIGINT) FROM video_device_raw
UNION ALL SELECT 'video_device_raw', 'video_id',
       CAST(COUNT(*) FILTER (WHERE video_id IS NULL) AS BIGINT) FROM video_device_raw
UNION ALL SELECT 'video_device_raw', 'deviceType',
       CAST(COUNT(*) FILTER (WHERE deviceType IS NULL) AS BIGINT) FROM video_device_raw
