"""Plain SQL for results that bring several features together."""

from sensorkit.plans.battery_sql import PHONE_BATTERY_CHARGING_DURATION_SQL
from sensorkit.plans.steps_sql import STEP_COUNT_PER_DAY_SQL

FEATURE_RESULTS_SQL = f"""
SELECT 'phone_battery_charging_duration' AS result, user_id, date, duration_us AS value
FROM ({PHONE_BATTERY_CHARGING_DURATION_SQL})
UNION ALL
SELECT 'step_count_per_day', user_id, date, steps
FROM ({STEP_COUNT_PER_DAY_SQL})
"""

PARTICIPANT_DAY_TABLE_SQL = f"""
SELECT user_id, date, c.duration_minutes AS charging_minutes, s.steps
FROM ({PHONE_BATTERY_CHARGING_DURATION_SQL}) c
FULL JOIN ({STEP_COUNT_PER_DAY_SQL}) s USING (user_id, date)
"""

# The battery table without readings of reset clocks, and with status spelling repaired.
_REPAIRED = """
WITH repaired_battery_level AS MATERIALIZED (
  SELECT * REPLACE (translate(trim(status, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS status)
  FROM android_phone_battery_level WHERE reading_time >= 946684800 AND NOT isnan(reading_time)
)
"""
_VALID_CHARGING_SQL = PHONE_BATTERY_CHARGING_DURATION_SQL.replace("android_phone_battery_level", "repaired_battery_level")

GROUP_PREPROCESSING_RUN_SQL = f"""
{_REPAIRED}
{FEATURE_RESULTS_SQL}
UNION ALL
SELECT 'valid_charging_duration', user_id, date, duration_us FROM ({_VALID_CHARGING_SQL})
UNION ALL
SELECT 'valid_step_count', user_id, date, steps
FROM ({STEP_COUNT_PER_DAY_SQL}) WHERE date >= DATE '2000-01-01'
"""
