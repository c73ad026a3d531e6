-- Shift records decoded by the shift field rules: one row per record, with bad = rejected.
shift_rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, key, value FROM shift_log
),
shift_json AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM (SELECT *, decode(value) AS v FROM shift_rec)
),
shift_raw AS (
  SELECT topic, "partition", "offset", ts, key, value, j,
    json_type(j, '$.merchant_id') AS k1, json_extract_string(j, '$.merchant_id') AS s1,
    json_type(j, '$.shift_id') AS k2, json_extract_string(j, '$.shift_id') AS s2,
    json_type(j, '$.shift') AS k3,
    json_type(j, '$.lat') AS k4, json_type(j, '$.lng') AS k5, json_type(j, '$.request_id') AS k6,
    json_type(j, '$.shift.id') AS i1, json_extract_string(j, '$.shift.id') AS t1,
    json_type(j, '$.shift.user_id') AS i2, json_extract_string(j, '$.shift.user_id') AS t2,
    json_type(j, '$.shift.start_shift') AS i3, json_extract_string(j, '$.shift.start_shift') AS t3,
    json_type(j, '$.shift.end_shift') AS i4, json_extract_string(j, '$.shift.end_shift') AS t4,
    json_type(j, '$.shift.created_at') AS i5, json_extract_string(j, '$.shift.created_at') AS t5,
    json_type(j, '$.shift.updated_at') AS i6, json_extract_string(j, '$.shift.updated_at') AS t6,
    json_type(j, '$.shift.merchant_id') AS i7, json_extract_string(j, '$.shift.merchant_id') AS t7,
    json_type(j, '$.shift.device_id') AS i8, json_extract_string(j, '$.shift.device_id') AS t8,
    json_type(j, '$.shift.start_shift_lat') AS i9, json_type(j, '$.shift.start_shift_lng') AS i10,
    json_type(j, '$.shift.end_shift_lat') AS i11, json_type(j, '$.shift.end_shift_lng') AS i12
  FROM shift_json
),
shift_typed AS (
  SELECT *,
    CASE WHEN k2 IN ('UBIGINT', 'BIGINT') OR (k2 = 'VARCHAR' AND regexp_full_match(s2, '-?[0-9]+')) THEN TRY_CAST(s2 AS BIGINT) END AS shift_id_v,
    CASE WHEN k1 IN ('UBIGINT', 'BIGINT') OR (k1 = 'VARCHAR' AND regexp_full_match(s1, '-?[0-9]+')) THEN TRY_CAST(s1 AS BIGINT) END AS merchant_id_v,
    CASE WHEN i1 IN ('UBIGINT', 'BIGINT') OR (i1 = 'VARCHAR' AND regexp_full_match(t1, '-?[0-9]+')) THEN TRY_CAST(t1 AS BIGINT) END AS id_v,
    CASE WHEN i7 IN ('UBIGINT', 'BIGINT') OR (i7 = 'VARCHAR' AND regexp_full_match(t7, '-?[0-9]+')) THEN TRY_CAST(t7 AS BIGINT) END AS smerchant_v,
    CASE WHEN i8 IN ('UBIGINT', 'BIGINT') OR (i8 = 'VARCHAR' AND regexp_full_match(t8, '-?[0-9]+')) THEN TRY_CAST(t8 AS BIGINT) END AS device_v,
    CASE WHEN i2 IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE') THEN t2 END AS user_id,
    CASE WHEN i3 IN ('UBIGINT', 'BIGINT') OR (i3 = 'VARCHAR' AND regexp_full_match(t3, '-?[0-9]+')) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(t3 AS BIGINT))
         WHEN i3 = 'VARCHAR' AND regexp_full_match(t3, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
           THEN TRY_CAST(t3 AS TIMESTAMPTZ) END AS start_shift,
    CASE WHEN i4 IN ('UBIGINT', 'BIGINT') OR (i4 = 'VARCHAR' AND regexp_full_match(t4, '-?[0-9]+')) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(t4 AS BIGINT))
         WHEN i4 = 'VARCHAR' AND regexp_full_match(t4, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
           THEN TRY_CAST(t4 AS TIMESTAMPTZ) END AS end_shift,
    CASE WHEN i5 IN ('UBIGINT', 'BIGINT') OR (i5 = 'VARCHAR' AND regexp_full_match(t5, '-?[0-9]+')) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(t5 AS BIGINT))
         WHEN i5 = 'VARCHAR' AND regexp_full_match(t5, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
           THEN TRY_CAST(t5 AS TIMESTAMPTZ) END AS created_at,
    CASE WHEN i6 IN ('UBIGINT', 'BIGINT') OR (i6 = 'VARCHAR' AND regexp_full_match(t6, '-?[0-9]+')) THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(TRY_CAST(t6 AS BIGINT))
         WHEN i6 = 'VARCHAR' AND regexp_full_match(t6, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
           THEN TRY_CAST(t6 AS TIMESTAMPTZ) END AS updated_at
  FROM shift_raw
),
shift_decoded AS (
  SELECT *, COALESCE(shift_id_v, 0) AS shift_id, COALESCE(id_v, 0) AS id,
    value IS NULL OR j IS NULL
    OR (k1 IS NOT NULL AND k1 <> 'NULL' AND merchant_id_v IS NULL)
    OR (k2 IS NOT NULL AND k2 <> 'NULL' AND shift_id_v IS NULL)
    OR (k3 IS NOT NULL AND k3 NOT IN ('NULL', 'OBJECT'))
    OR (k4 IS NOT NULL AND k4 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (k5 IS NOT NULL AND k5 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (k6 IS NOT NULL AND k6 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
    OR (k3 = 'OBJECT' AND (
         (i1 IS NOT NULL AND i1 <> 'NULL' AND id_v IS NULL)
      OR (i2 IS NOT NULL AND i2 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
      OR (i3 IS NOT NULL AND i3 <> 'NULL' AND start_shift IS NULL)
      OR (i4 IS NOT NULL AND i4 <> 'NULL' AND end_shift IS NULL)
      OR (i5 IS NOT NULL AND i5 <> 'NULL' AND created_at IS NULL)
      OR (i6 IS NOT NULL AND i6 <> 'NULL' AND updated_at IS NULL)
      OR (i7 IS NOT NULL AND i7 <> 'NULL' AND smerchant_v IS NULL)
      OR (i8 IS NOT NULL AND i8 <> 'NULL' AND device_v IS NULL)
      OR (i9 IS NOT NULL AND i9 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
      OR (i10 IS NOT NULL AND i10 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
      OR (i11 IS NOT NULL AND i11 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE'))
      OR (i12 IS NOT NULL AND i12 NOT IN ('NULL', 'VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')))) AS bad
  FROM shift_typed
),
shift_ev AS (
  SELECT user_id AS driver, ts, "partition", "offset", start_shift, end_shift,
    (start_shift IS NOT NULL OR end_shift IS NOT NULL)
    AND (start_shift IS NULL OR start_shift < ts) AND (end_shift IS NULL OR end_shift > ts) AS active
  FROM shift_decoded WHERE NOT bad AND k3 = 'OBJECT' AND user_id IS NOT NULL
)
