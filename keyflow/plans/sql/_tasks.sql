-- Task records decoded by the task field rules: one row per record, with bad = rejected.
task_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM task_log
),
task_json AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM (SELECT *, decode(value) AS v FROM task_rec)
),
task_raw AS (
  SELECT topic, "partition", "offset", ts, key, value, j,
    json_type(j, '$.task_id') AS k1, json_extract_string(j, '$.task_id') AS s1,
    json_type(j, '$.merchant_id') AS k2, json_extract_string(j, '$.merchant_id') AS s2,
    json_type(j, '$.user_id') AS k3, json_extract_string(j, '$.user_id') AS s3,
    json_type(j, '$.status') AS k4, json_extract_string(j, '$.status') AS s4,
    json_type(j, '$.team_ids') AS k5,
    json_type(j, '$.request_id') AS k6, json_extract_string(j, '$.request_id') AS s6,
    json_type(j, '$.last_assigned_time') AS k7, json_extract_string(j, '$.last_assigned_time') AS s7
  FROM task_json
),
task_typed AS (
  SELECT *,
    CASE WHEN k1 IN ('UBIGINT', 'BIGINT') OR (k1 = 'VARCHAR' AND regexp_full_match(s1, '-?[0-9]+')) THEN TRY_CAST(s1 AS BIGINT) END AS task_id,
    CASE WHEN k2 IN ('UBIGINT', 'BIGINT') OR (k2 = 'VARCHAR' AND regexp_full_match(s2, '-?[0-9]+')) THEN TRY_CAST(s2 AS BIGINT) END AS merchant_id,
    CASE WHEN k3 IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN s3 END AS user_id,
    CASE WHEN k4 IN ('UBIGINT', 'BIGINT') OR (k4 = 'VARCHAR' AND regexp_full_match(s4, '-?[0-9]+')) THEN TRY_CAST(s4 AS BIGINT) END AS status,
    CASE WHEN k6 IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN s6 END AS request_id,
    CASE WHEN k7 IN ('UBIGINT', 'BIGINT') OR (k7 = 'VARCHAR' AND regexp_full_match(s7, '-?[0-9]+')) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(s7 AS BIGINT))
         WHEN k7 = 'VARCHAR' AND regexp_full_match(s7, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
           THEN TRY_CAST(s7 AS TIMESTAMPTZ) END AS last_assigned_time
  FROM task_raw
),
task_decoded AS (
  SELECT *,
    value IS NULL OR j IS NULL
    OR (k1 IS NOT NULL AND k1 <> 'NULL' AND task_id IS NULL)
    OR (k2 IS NOT NULL AND k2 <> 'NULL' AND merchant_id IS NULL)
    OR (k3 IS NOT NULL AND k3 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (k4 IS NOT NULL AND k4 <> 'NULL' AND status IS NULL)
    OR (k5 IS NOT NULL AND k5 NOT IN ('NULL', 'ARRAY'))
    OR (k6 IS NOT NULL AND k6 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (k7 IS NOT NULL AND k7 <> 'NULL' AND last_assigned_time IS NULL) AS bad
  FROM task_typed
),
task_ev AS (
  SELECT user_id AS driver, task_id, ts, "partition", "offset" FROM task_decoded
  WHERE NOT bad AND user_id IS NOT NULL
)
