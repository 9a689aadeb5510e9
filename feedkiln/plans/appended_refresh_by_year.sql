-- Rows, refreshes and latest refresh per account and event year of the appended commissions.
WITH named AS (
  SELECT *, string_split(regexp_replace(file_name, '\.csv$', ''), '-') AS parts
  FROM report_files
), typed AS (
  SELECT *, TRY_CAST(parts[4] AS INTEGER) AS ry, TRY_CAST(parts[5] AS INTEGER) AS rm,
         TRY_CAST(parts[6] AS INTEGER) AS rd
  FROM named
), parsed AS (
  SELECT file_path, folder, file_name, size_bytes, modified_at,
    CASE WHEN NOT suffix(file_name, '.csv') THEN 'suffix'
         WHEN len(parts) <> 6 THEN 'part_count'
         WHEN NOT (regexp_full_match(parts[1], '[+-]?[0-9]+') AND regexp_full_match(parts[4], '[+-]?[0-9]+')
                   AND regexp_full_match(parts[5], '[+-]?[0-9]+') AND regexp_full_match(parts[6], '[+-]?[0-9]+'))
           THEN 'not_integer'
         WHEN parts[2] || '-' || parts[3] NOT IN ('Fee-Earnings', 'Fee-Orders', 'Fee-DailyTrends')
           THEN 'unknown_report'
         WHEN NOT (ry BETWEEN 1 AND 9999 AND rm BETWEEN 1 AND 12 AND rd BETWEEN 1 AND 31)
              OR TRY_STRPTIME(printf('%04d-%02d-%02d', ry, rm, rd), '%Y-%m-%d') IS NULL
           THEN 'invalid_date'
    END AS reject_reason,
    parts, ry, rm, rd
  FROM typed
), files AS (
  SELECT file_path, folder, file_name, size_bytes, modified_at, reject_reason,
    CASE WHEN reject_reason IS NULL THEN TRY_CAST(parts[1] AS INTEGER) END AS data_year,
    CASE WHEN reject_reason IS NULL THEN parts[2] || '-' || parts[3] END AS report_name,
    CASE WHEN reject_reason IS NULL THEN
      CASE parts[2] || '-' || parts[3] WHEN 'Fee-Earnings' THEN 'commissions'
        WHEN 'Fee-Orders' THEN 'orders' ELSE 'daily_clicks' END END AS target_table,
    CASE WHEN reject_reason IS NULL THEN make_date(ry, rm, rd) END AS refresh_date
  FROM parsed
), hdr AS (
  SELECT file_path, starts_with(line, chr(65279)) AS had_bom,
         CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS header
  FROM report_lines WHERE line_no = 1
), stats AS (
  SELECT file_path, COUNT(*) AS n_lines,
    COUNT(*) FILTER (WHERE line_no >= 2) AS n_data_lines,
    COUNT(*) FILTER (WHERE line_no >= 2 AND line = '') AS n_blank_lines,
    list(line) FILTER (WHERE line_no >= 2 AND line <> '') AS data_lines
  FROM report_lines GROUP BY file_path
), summary AS (
  SELECT f.*, COALESCE(s.n_lines, 0) > 0 AS has_lines, h.header, h.had_bom,
    string_split(h.header, ',') AS header_names,
    CASE f.report_name
      WHEN 'Fee-Earnings' THEN ['Category', 'Name', 'ASIN', 'Seller', 'Tracking ID', 'Date Shipped',
        'Price($)', 'Items Shipped', 'Returns', 'Revenue($)', 'Ad Fees($)', 'Device Type Group']
      WHEN 'Fee-Orders' THEN ['Category', 'Name', 'ASIN', 'Date', 'Qty', 'Price($)', 'Link Type',
        'Tag', 'Indirect Sales', 'Device Type Group']
      WHEN 'Fee-DailyTrends' THEN ['Date', 'Clicks', 'Items Ordered (Amazon)',
        'Items Ordered (3rd Party)', 'Total Items Ordered', 'Conversion']
    END AS allowed,
    CAST(COALESCE(s.n_data_lines, 0) AS BIGINT) AS n_data_lines,
    CAST(COALESCE(s.n_blank_lines, 0) AS BIGINT) AS n_blank_lines,
    CAST(COALESCE(len(list_filter(s.data_lines, lambda x: length(x) - length(replace(x, ',', ''))
         <> length(h.header) - length(replace(h.header, ',', '')))), 0) AS BIGINT) AS n_ragged_lines
  FROM files f LEFT JOIN stats s USING (file_path) LEFT JOIN hdr h USING (file_path)
), checked AS (
  SELECT *, list_filter(header_names, lambda x: NOT list_contains(allowed, x)) AS unexpected_columns
  FROM summary
), judged AS (
  SELECT *, len(unexpected_columns) = 0 AS columns_ok,
    reject_reason IS NULL AND has_lines AND len(unexpected_columns) = 0
      AND n_blank_lines = 0 AND n_ragged_lines = 0 AS accepted,
    CASE WHEN reject_reason IS NOT NULL THEN reject_reason
         WHEN NOT has_lines THEN 'empty_file'
         WHEN len(unexpected_columns) > 0 THEN 'unexpected_columns'
         WHEN n_blank_lines > 0 OR n_ragged_lines > 0 THEN 'bad_lines' END AS reason
  FROM checked
), appended AS (
SELECT j.folder,
  string_split(l.line, ',')[list_position(j.header_names, 'Category')] AS category_name,
  string_split(l.line, ',')[list_position(j.header_names, 'Name')] AS product_name,
  string_split(l.line, ',')[list_position(j.header_names, 'ASIN')] AS product_asin,
  string_split(l.line, ',')[list_position(j.header_names, 'Seller')] AS seller,
  string_split(l.line, ',')[list_position(j.header_names, 'Tracking ID')] AS associate_tracking_id,
  string_split(l.line, ',')[list_position(j.header_names, 'Date Shipped')] AS date_shipped,
  string_split(l.line, ',')[list_position(j.header_names, 'Price($)')] AS unit_price,
  string_split(l.line, ',')[list_position(j.header_names, 'Items Shipped')] AS qty_shipped,
  string_split(l.line, ',')[list_position(j.header_names, 'Returns')] AS is_return,
  string_split(l.line, ',')[list_position(j.header_names, 'Revenue($)')] AS revenue,
  string_split(l.line, ',')[list_position(j.header_names, 'Ad Fees($)')] AS commission,
  string_split(l.line, ',')[list_position(j.header_names, 'Device Type Group')] AS device_type,
  TIMESTAMPTZ '2025-09-05 00:00:00+00' AS wh_loaded_at, j.file_name AS source_csv, j.refresh_date
FROM judged j JOIN report_lines l ON l.file_path = j.file_path AND l.line_no >= 2
WHERE j.accepted AND j.report_name = 'Fee-Earnings'
)
SELECT folder, CAST(year(CASE WHEN regexp_matches(date_shipped, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    THEN TRY_STRPTIME(substr(date_shipped, 1, 10), '%Y-%m-%d') END) AS INTEGER) AS event_year,
  CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(DISTINCT refresh_date) AS BIGINT) AS n_refreshes,
  MAX(refresh_date) AS latest_refresh_date
FROM appended GROUP BY 1, 2
