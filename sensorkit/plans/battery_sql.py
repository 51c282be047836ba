"""Plain SQL statements (DuckDB dialect) of the battery results.

Each constant states one battery result over the raw table
``android_phone_battery_level`` in plain SQL, the slow and obvious way
(one window per user).  Tests run them in DuckDB and compare with the Spark
plans.  Input order is DuckDB's scan order of the table.
"""

# Typed, deduplicated battery readings with the gap to the user's next reading.
BATTERY_GAPS_CTE = """
WITH raw AS (
  SELECT *, row_number() OVER () - 1 AS seq FROM android_phone_battery_level
), typed AS (
  SELECT user_id, status, is_plugged, seq,
    CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS battery_level,
    CASE WHEN isnan(reading_time) THEN NULL
         ELSE CAST(round(reading_time * 1000000) AS BIGINT) END AS ts_us
  FROM raw
), kept AS (
  SELECT * FROM typed WHERE user_id IS NOT NULL AND ts_us IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, ts_us, battery_level ORDER BY seq) = 1
), gaps AS (
  SELECT *,
    lead(ts_us) OVER (PARTITION BY user_id ORDER BY ts_us, seq) - ts_us AS gap_us,
    ts_us - lag(ts_us) OVER (PARTITION BY user_id ORDER BY ts_us, seq) AS gap_prev_us,
    row_number() OVER (PARTITION BY user_id ORDER BY ts_us, seq) AS position
  FROM kept
)
"""

BATTERY_READING_DEDUP_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, make_timestamp(ts_us) AS ts, battery_level, status, is_plugged, seq
FROM kept
"""

BATTERY_GAP_TO_NEXT_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, make_timestamp(ts_us) AS ts, battery_level, status, gap_us
FROM gaps
"""

BATTERY_GAP_TO_PREVIOUS_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, make_timestamp(ts_us) AS ts, battery_level, status, gap_prev_us AS gap_us
FROM gaps
"""

ORDERED_BATTERY_READINGS_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, CAST(position AS BIGINT) AS position, make_timestamp(ts_us) AS ts,
  battery_level, status
FROM gaps
"""

BATTERY_STATUS_DURATION_PER_DAY_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_us) AS DATE) AS date, status,
  CAST(coalesce(sum(gap_us), 0) AS BIGINT) AS duration_us,
  CAST(coalesce(sum(gap_us), 0) AS DOUBLE) / 60000000 AS duration_minutes
FROM gaps WHERE status IS NOT NULL
GROUP BY 1, 2, 3
"""

PHONE_BATTERY_CHARGING_DURATION_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_us) AS DATE) AS date, 'CHARGING' AS status,
  CAST(coalesce(sum(gap_us), 0) AS BIGINT) AS duration_us,
  CAST(coalesce(sum(gap_us), 0) AS DOUBLE) / 60000000 AS duration_minutes
FROM gaps WHERE status = 'CHARGING'
GROUP BY 1, 2
"""

CHARGING_DURATION_PER_HOUR_SQL = BATTERY_GAPS_CTE + """
SELECT user_id, CAST(make_timestamp(ts_us) AS DATE) AS date,
  CAST(hour(make_timestamp(ts_us)) AS INTEGER) AS hour,
  CAST(coalesce(sum(gap_us), 0) AS BIGINT) AS duration_us,
  CAST(coalesce(sum(gap_us), 0) AS DOUBLE) / 60000000 AS duration_minutes
FROM gaps WHERE status = 'CHARGING'
GROUP BY 1, 2, 3
"""

BATTERY_LEVEL_SCAN_SQL = """
SELECT project_id, user_id, source_id,
  CASE WHEN isnan(reading_time) THEN NULL
       ELSE make_timestamp(CAST(round(reading_time * 1000000) AS BIGINT)) END AS ts,
  CASE WHEN isnan(time_received) THEN NULL
       ELSE make_timestamp(CAST(round(time_received * 1000000) AS BIGINT)) END AS time_received,
  CASE WHEN isnan(battery_level) THEN NULL ELSE battery_level END AS battery_level,
  is_plugged, status, row_number() OVER () - 1 AS seq
FROM android_phone_battery_level
"""
