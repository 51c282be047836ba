"""Plain SQL statements (DuckDB dialect) of the step results.

States each step result over the raw tables ``android_phone_step_count`` and
``android_phone_step_count_legacy`` in plain SQL; tests run them in DuckDB
and compare with the Spark plans.
"""

# Both layouts typed into (layout, user, time, steps), input order per layout.
STEP_READINGS_CTE = """
WITH cur AS (
  SELECT 'current' AS layout, project_id, user_id, source_id,
    CASE WHEN isnan(reading_time) THEN NULL
         ELSE CAST(round(reading_time * 1000000) AS BIGINT) END AS ts_us,
    CASE WHEN isnan(time_received) THEN NULL
         ELSE CAST(round(time_received * 1000000) AS BIGINT) END AS received_us,
    CAST(steps AS BIGINT) AS steps,
    row_number() OVER () - 1 AS seq
  FROM android_phone_step_count
), leg AS (
  SELECT 'legacy' AS layout, project_id, user_id, CAST(NULL AS VARCHAR) AS source_id,
    epoch_us(reading_time) AS ts_us, CAST(NULL AS BIGINT) AS received_us,
    CASE WHEN regexp_full_match(steps, '[+-]?[0-9]+(\\.0+)?')
         THEN TRY_CAST(regexp_extract(steps, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS steps,
    row_number() OVER () - 1 AS seq
  FROM android_phone_step_count_legacy
), readings AS (
  SELECT * FROM cur UNION ALL SELECT * FROM leg
), kept AS (
  SELECT DISTINCT user_id, ts_us, steps FROM readings
  WHERE user_id IS NOT NULL AND ts_us IS NOT NULL
)
"""

STEP_COUNT_SCAN_SQL = STEP_READINGS_CTE + """
SELECT layout, project_id, user_id, source_id, make_timestamp(ts_us) AS ts,
  make_timestamp(received_us) AS time_received, steps, seq
FROM readings
"""

STEP_READING_DEDUP_SQL = STEP_READINGS_CTE + """
SELECT user_id, make_timestamp(ts_us) AS ts, steps FROM kept
"""

STEP_COUNT_PER_DAY_SQL = STEP_READINGS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_us) AS DATE) AS date,
  CAST(coalesce(sum(steps), 0) AS BIGINT) AS steps
FROM kept GROUP BY 1, 2
"""

STEP_COUNT_PER_HOUR_SQL = STEP_READINGS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_us) AS DATE) AS date,
  CAST(hour(make_timestamp(ts_us)) AS INTEGER) AS hour,
  CAST(coalesce(sum(steps), 0) AS BIGINT) AS steps
FROM kept GROUP BY 1, 2, 3
"""
