-- How each report column is written across the payloads of a run.
WITH h AS (
  SELECT run_ts, report, payload,
    unnest(json_extract_string(payload, '$.columnHeaders[*].name')) AS column_name,
    generate_subscripts(json_extract_string(payload, '$.columnHeaders[*].name'), 1) - 1 AS pos
  FROM api_responses
), v AS (
  SELECT h.run_ts, h.report, h.column_name, h.pos, h.payload,
    COALESCE(CAST(json_extract(h.payload, '$.rows') AS JSON[]), []) AS rows
  FROM h
), t AS (
  SELECT run_ts, report, column_name,
    list_transform(rows, lambda r: json_type(r, '$[' || pos || ']')) AS types
  FROM v
)
SELECT run_ts, report, column_name, CAST(COUNT(*) AS BIGINT) AS n_payloads,
  CAST(SUM(len(list_filter(types, lambda x: x IN ('BIGINT', 'UBIGINT', 'HUGEINT')))) AS BIGINT) AS n_integer_values,
  CAST(SUM(len(list_filter(types, lambda x: x IN ('DOUBLE')))) AS BIGINT) AS n_float_values,
  CAST(SUM(len(list_filter(types, lambda x: x = 'VARCHAR'))) AS BIGINT) AS n_text_values,
  CAST(SUM(len(list_filter(types, lambda x: x = 'NULL'))) AS BIGINT) AS n_null_values
FROM t GROUP BY run_ts, report, column_name
