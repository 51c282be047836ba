"""Plain SQL statements (DuckDB dialect) of the features that follow readings through time."""

from sensorkit.plans.battery_sql import BATTERY_GAPS_CTE, BATTERY_READING_DEDUP_SQL
from sensorkit.plans.results_sql import PARTICIPANT_DAY_TABLE_SQL
from sensorkit.plans.steps_sql import STEP_READING_DEDUP_SQL

CHARGING_SESSIONS_SQL = BATTERY_GAPS_CTE + """
, marked AS (
  SELECT *, coalesce(status = 'CHARGING', false) AS charging,
    sum(CASE WHEN coalesce(status = 'CHARGING', false) THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY position) AS others
  FROM gaps
), sessions AS (
  SELECT user_id, others, min(ts_us) AS start_us, max(ts_us) + coalesce(arg_max_null(gap_us, position), 0) AS end_us,
    arg_max_null(gap_us, position) IS NOT NULL AS ended,
    arg_min_null(battery_level, position) AS start_level, arg_max_null(battery_level, position) AS last_level
  FROM marked WHERE charging GROUP BY user_id, others
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY others) AS session,
  make_timestamp(start_us) AS start_ts, make_timestamp(end_us) AS end_ts, ended, end_us - start_us AS duration_us, start_level, last_level
FROM sessions
"""

STEPS_WITH_BATTERY_STATE_SQL = f"""
WITH states AS (
  SELECT * FROM ({BATTERY_READING_DEDUP_SQL})
  QUALIFY row_number() OVER (PARTITION BY user_id, ts ORDER BY seq DESC) = 1
)
SELECT s.user_id, s.ts, s.steps, b.ts AS battery_ts, b.battery_level, b.status
FROM ({STEP_READING_DEDUP_SQL}) s ASOF LEFT JOIN states b ON s.user_id = b.user_id AND s.ts >= b.ts
"""

DATA_COVERAGE_PER_DAY_SQL = f"""
WITH readings AS (
  SELECT user_id, ts, true AS battery FROM ({BATTERY_READING_DEDUP_SQL})
  UNION ALL SELECT user_id, ts, false FROM ({STEP_READING_DEDUP_SQL})
), edges AS (
  SELECT user_id, CAST(ts AS DATE) AS date, ts FROM readings
  UNION SELECT user_id, CAST(ts AS DATE), date_trunc('day', ts) FROM readings
  UNION SELECT user_id, CAST(ts AS DATE), date_trunc('day', ts) + INTERVAL 1 DAY FROM readings
), gaps AS (
  SELECT user_id, date, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY user_id, date ORDER BY ts) AS gap FROM edges
), longest AS (SELECT user_id, date, max(gap) AS longest_gap_us FROM gaps GROUP BY ALL),
days AS (
  SELECT user_id, CAST(ts AS DATE) AS date, CAST(count(DISTINCT hour(ts)) FILTER (battery) AS INTEGER) AS battery_hours,
    CAST(count(DISTINCT hour(ts)) FILTER (NOT battery) AS INTEGER) AS step_hours
  FROM readings GROUP BY ALL
)
SELECT user_id, date, battery_hours, step_hours, longest_gap_us,
  CAST(date - lag(date) OVER (PARTITION BY user_id ORDER BY date) - 1 AS INTEGER) AS missing_days
FROM days JOIN longest USING (user_id, date)
"""

STUDY_WEEK_REPORT_SQL = f"""
WITH members AS (
  SELECT user_id, project_id FROM android_phone_battery_level
  UNION SELECT user_id, project_id FROM android_phone_step_count
  UNION SELECT user_id, project_id FROM android_phone_step_count_legacy
)
SELECT project_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT user_id) AS participants,
  count(*) AS participant_days, median(steps) AS median_steps, median(charging_minutes) AS median_charging_minutes
FROM ({PARTICIPANT_DAY_TABLE_SQL}) JOIN members USING (user_id)
WHERE project_id IS NOT NULL GROUP BY ALL
"""
