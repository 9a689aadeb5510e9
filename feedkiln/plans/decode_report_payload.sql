-- Decoded report rows of every payload, typed and tagged with the request.
WITH p AS (
  SELECT run_ts, report, video_id, fetched_at,
    json_extract_string(payload, '$.columnHeaders[*].name') AS names,
    CAST(json_extract(payload, '$.rows') AS JSON[]) AS rows
  FROM api_responses 
), e AS (
  SELECT run_ts, report, video_id, fetched_at, names,
    CAST(generate_subscripts(rows, 1) - 1 AS INTEGER) AS row_index, unnest(rows) AS row
  FROM p WHERE rows IS NOT NULL AND len(rows) > 0
), cells AS (
  SELECT *, CASE WHEN list_position(names, 'day') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'day') - 1) || ']') END AS j_day, CASE WHEN list_position(names, 'deviceType') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'deviceType') - 1) || ']') END AS j_deviceType, CASE WHEN list_position(names, 'views') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'views') - 1) || ']') END AS j_views, CASE WHEN list_position(names, 'engagedViews') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'engagedViews') - 1) || ']') END AS j_engagedViews, CASE WHEN list_position(names, 'estimatedMinutesWatched') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'estimatedMinutesWatched') - 1) || ']') END AS j_estimatedMinutesWatched, CASE WHEN list_position(names, 'estimatedRevenue') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'estimatedRevenue') - 1) || ']') END AS j_estimatedRevenue, CASE WHEN list_position(names, 'likes') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'likes') - 1) || ']') END AS j_likes, CASE WHEN list_position(names, 'dislikes') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'dislikes') - 1) || ']') END AS j_dislikes, CASE WHEN list_position(names, 'shares') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'shares') - 1) || ']') END AS j_shares, CASE WHEN list_position(names, 'comments') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'comments') - 1) || ']') END AS j_comments, CASE WHEN list_position(names, 'subscribersGained') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'subscribersGained') - 1) || ']') END AS j_subscribersGained, CASE WHEN list_position(names, 'subscribersLost') IS NOT NULL THEN json_extract(row, '$[' || (list_position(names, 'subscribersLost') - 1) || ']') END AS j_subscribersLost
  FROM e
)
SELECT run_ts, report, video_id, fetched_at, row_index,
  CASE WHEN json_type(j_day) = 'NULL' THEN NULL ELSE json_extract_string(j_day, '$') END AS day, CASE WHEN json_type(j_deviceType) = 'NULL' THEN NULL ELSE json_extract_string(j_deviceType, '$') END AS device_type,
  CAST(trunc(TRY_CAST(CASE WHEN json_type(j_views) = 'NULL' THEN NULL ELSE json_extract_string(j_views, '$') END AS DOUBLE)) AS BIGINT) AS views, CAST(trunc(TRY_CAST(CASE WHEN json_type(j_engagedViews) = 'NULL' THEN NULL ELSE json_extract_string(j_engagedViews, '$') END AS DOUBLE)) AS BIGINT) AS engaged_views,
  CAST(trunc(TRY_CAST(CASE WHEN json_type(j_estimatedMinutesWatched) = 'NULL' THEN NULL ELSE json_extract_string(j_estimatedMinutesWatched, '$') END AS DOUBLE)) AS BIGINT) AS minutes_watched,
  TRY_CAST(CASE WHEN json_type(j_estimatedRevenue) = 'NULL' THEN NULL ELSE json_extract_string(j_estimatedRevenue, '$') END AS DOUBLE) AS revenue,
  CAST(trunc(TRY_CAST(CASE WHEN json_type(j_likes) = 'NULL' THEN NULL ELSE json_extract_string(j_likes, '$') END AS DOUBLE)) AS BIGINT) AS likes, CAST(trunc(TRY_CAST(CASE WHEN json_type(j_dislikes) = 'NULL' THEN NULL ELSE json_extract_string(j_dislikes, '$') END AS DOUBLE)) AS BIGINT) AS dislikes, CAST(trunc(TRY_CAST(CASE WHEN json_type(j_shares) = 'NULL' THEN NULL ELSE json_extract_string(j_shares, '$') END AS DOUBLE)) AS BIGINT) AS shares,
  CAST(trunc(TRY_CAST(CASE WHEN json_type(j_comments) = 'NULL' THEN NULL ELSE json_extract_string(j_comments, '$') END AS DOUBLE)) AS BIGINT) AS comments, CAST(trunc(TRY_CAST(CASE WHEN json_type(j_subscribersGained) = 'NULL' THEN NULL ELSE json_extract_string(j_subscribersGained, '$') END AS DOUBLE)) AS BIGINT) AS subscribers_gained,
  CAST(trunc(TRY_CAST(CASE WHEN json_type(j_subscribersLost) = 'NULL' THEN NULL ELSE json_extract_string(j_subscribersLost, '$') END AS DOUBLE)) AS BIGINT) AS subscribers_lost
FROM cells
