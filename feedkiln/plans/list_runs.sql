-- Runs present in the landing listing, with object counts and bytes.
WITH k AS (
  SELECT *, regexp_extract(object_key, '^raw/source=([^/]+)/report=([^/]+)/run_ts=([^/]*)/([^/]+)$',
         ['src', 'rep', 'stamp', 'file']) AS m
  FROM run_objects
  WHERE regexp_full_match(object_key, 'raw/source=[^/]+/report=[^/]+/run_ts=[^/]*/[^/]+')
)
SELECT m.rep AS report, (strptime(m.stamp, '%Y%m%d%H%M%S') AT TIME ZONE 'UTC') AS run_ts,
       CAST(COUNT(*) AS BIGINT) AS n_objects, CAST(SUM(size_bytes) AS BIGINT) AS total_bytes
FROM k
WHERE m.src = 'youtubeanalytics_v2' AND m.rep IN ('report-timebased', 'report-devicetype')
  AND regexp_full_match(m.stamp, '[0-9]{14}') AND TRY_STRPTIME(m.stamp, '%Y%m%d%H%M%S') IS NOT NULL
  AND suffix(m.file, '.parquet')
GROUP BY 1, 2
