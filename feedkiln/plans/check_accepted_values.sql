-- Device values outside the accepted list, with the number of rows holding each.
SELECT deviceType AS value, CAST(COUNT(*) AS BIGINT) AS n_records
FROM video_device_raw
WHERE deviceType IS NOT NULL
  AND deviceType NOT IN ('DESKTOP', 'GAME_CONSOLE', 'MOBILE', 'TABLET', 'TV', 'UNKNOWN_PLATFORM')
GROUP BY deviceType
