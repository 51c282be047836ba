"""Every query agrees with its plain-SQL statement in DuckDB, on real and odd tables."""

import pytest

from sensorkit.plans import battery_sql, examples, jobs, results_sql, steps_sql, timelines_sql
from tests.compare import assert_same, duckdb_over

CASES = [
    (jobs.battery_level_scan, battery_sql.BATTERY_LEVEL_SCAN_SQL),
    (jobs.battery_reading_dedup, battery_sql.BATTERY_READING_DEDUP_SQL),
    (jobs.battery_gap_to_next, battery_sql.BATTERY_GAP_TO_NEXT_SQL),
    (jobs.battery_gap_to_previous, battery_sql.BATTERY_GAP_TO_PREVIOUS_SQL),
    (jobs.ordered_battery_readings, battery_sql.ORDERED_BATTERY_READINGS_SQL),
    (jobs.battery_status_duration_per_day, battery_sql.BATTERY_STATUS_DURATION_PER_DAY_SQL),
    (jobs.charging_duration_per_hour, battery_sql.CHARGING_DURATION_PER_HOUR_SQL),
    (jobs.phone_battery_charging_duration, battery_sql.PHONE_BATTERY_CHARGING_DURATION_SQL),
    (jobs.step_count_scan, steps_sql.STEP_COUNT_SCAN_SQL),
    (jobs.step_reading_dedup, steps_sql.STEP_READING_DEDUP_SQL),
    (jobs.step_count_per_day, steps_sql.STEP_COUNT_PER_DAY_SQL),
    (jobs.step_count_per_hour, steps_sql.STEP_COUNT_PER_HOUR_SQL),
    (jobs.participant_day_table, results_sql.PARTICIPANT_DAY_TABLE_SQL),
    (jobs.charging_sessions, timelines_sql.CHARGING_SESSIONS_SQL),
    (jobs.steps_with_battery_state, timelines_sql.STEPS_WITH_BATTERY_STATE_SQL),
    (jobs.data_coverage_per_day, timelines_sql.DATA_COVERAGE_PER_DAY_SQL),
    (jobs.study_week_report, timelines_sql.STUDY_WEEK_REPORT_SQL),
    (examples.group_preprocessing_run, results_sql.GROUP_PREPROCESSING_RUN_SQL),
    (jobs.per_user_function_steps_per_day, steps_sql.STEP_COUNT_PER_DAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, folder, query, sql):
    source = f"{data_root}/{folder}"
    assert_same(query(spark, source), duckdb_over(source), sql)
