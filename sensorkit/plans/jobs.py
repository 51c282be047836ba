"""Ready-to-run jobs over a source folder of export tables.

Every function takes the Spark session and the source folder (see
``sources.layout``) and returns a lazy DataFrame.  The feature results are
also written, as their run writes them, into a fresh folder under the
session's shared checkpoint folder, and returned as read back from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from sensorkit.config import checkpoint_dir
from sensorkit.plans import battery, quality, steps, timelines
from sensorkit.plans.run import RunOutput, run_features
from sensorkit.sources import sinks
from sensorkit.sources.csv_exports import read_csv_variable
from sensorkit.sources.layout import read_variable
from sensorkit.sources.schemas import BATTERY_COLUMNS, BATTERY_VARIABLE, STEP_COLUMNS, STEP_VARIABLE

CHARGING_DURATION_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("date", DateType()),
        StructField("status", StringType()),
        StructField("duration_us", LongType()),
        StructField("duration_minutes", DoubleType()),
    ]
)
STEPS_PER_DAY_SCHEMA = StructType(
    [StructField("user_id", StringType()), StructField("date", DateType()), StructField("steps", LongType())]
)
STEPS_PER_HOUR_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("date", DateType()),
        StructField("hour", IntegerType()),
        StructField("steps", LongType()),
    ]
)


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{kind}-{uuid.uuid4().hex}"


def battery_readings(spark: SparkSession, source: str) -> DataFrame:
    return read_variable(spark, source, BATTERY_VARIABLE)


def step_readings(spark: SparkSession, source: str) -> DataFrame:
    return read_variable(spark, source, STEP_VARIABLE)


def _write_and_read_back(spark: SparkSession, df: DataFrame, name: str, schema: StructType) -> DataFrame:
    folder = sinks.result_path(fresh_folder(spark, "results"), name)
    sinks.write_csv_result(df, folder)
    return sinks.read_csv_result(spark, folder, schema)


# Scans -------------------------------------------------------------------

def battery_level_scan(spark: SparkSession, source: str) -> DataFrame:
    """Every battery row, typed, with its input position."""
    return battery_readings(spark, source).select(*BATTERY_COLUMNS)


def step_count_scan(spark: SparkSession, source: str) -> DataFrame:
    """Every step row of both layouts, typed, with layout and input position."""
    return step_readings(spark, source).select(*STEP_COLUMNS)


# Battery -----------------------------------------------------------------

def battery_reading_dedup(spark: SparkSession, source: str) -> DataFrame:
    return battery.dedup_battery(battery_readings(spark, source)).drop("ts_us")


def battery_gap_to_next(spark: SparkSession, source: str) -> DataFrame:
    g = battery.battery_gaps(battery_readings(spark, source))
    return g.select("user_id", "ts", "battery_level", "status", "gap_us")


def battery_gap_to_previous(spark: SparkSession, source: str) -> DataFrame:
    g = battery.battery_gaps_to_previous(battery_readings(spark, source))
    return g.select("user_id", "ts", "battery_level", "status", "gap_us")


def ordered_battery_readings(spark: SparkSession, source: str) -> DataFrame:
    return battery.ordered_battery(battery_readings(spark, source))


def battery_status_duration_per_day(spark: SparkSession, source: str) -> DataFrame:
    return battery.status_duration_per_day(battery.battery_gaps(battery_readings(spark, source)))


def charging_duration_per_hour(spark: SparkSession, source: str) -> DataFrame:
    return battery.charging_duration_per_hour(battery.battery_gaps(battery_readings(spark, source)))


def phone_battery_charging_duration(spark: SparkSession, source: str) -> DataFrame:
    """Daily charging time, written as a CSV result folder and read back."""
    df = battery.phone_battery_charging_duration(battery_readings(spark, source))
    return _write_and_read_back(spark, df, "phone_battery_charging_duration", CHARGING_DURATION_SCHEMA)


# Steps -------------------------------------------------------------------

def step_reading_dedup(spark: SparkSession, source: str) -> DataFrame:
    return steps.step_readings_dedup(step_readings(spark, source))


def step_count_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Daily steps, written as a CSV result folder and read back."""
    df = steps.step_count_per_day(step_readings(spark, source))
    return _write_and_read_back(spark, df, "step_count_per_day", STEPS_PER_DAY_SCHEMA)


def step_count_per_hour(spark: SparkSession, source: str) -> DataFrame:
    """Hourly steps, written as a CSV result folder and read back."""
    df = steps.step_count_per_hour(step_readings(spark, source))
    return _write_and_read_back(spark, df, "step_count_per_hour", STEPS_PER_HOUR_SCHEMA)


def per_user_function_steps_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Daily steps from a pandas body run on each user's whole cleaned history."""
    return steps.step_count_per_day_per_user_function(step_readings(spark, source))


# Validation --------------------------------------------------------------

def reading_drop_summary(spark: SparkSession, source: str) -> DataFrame:
    return quality.reading_drop_summary(battery_readings(spark, source), step_readings(spark, source))


# Runs --------------------------------------------------------------------

def _run(
    spark: SparkSession,
    source: str,
    groups: Sequence[str],
    feature_names: Sequence[str] = ("all",),
    target: str | None = None,
    compress: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    out = RunOutput(target=target or fresh_folder(spark, "run"), compress=compress, overwrite=overwrite)
    return run_features(spark, source, out, groups=groups, feature_names=feature_names)


def configured_feature_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The default run: the first group, all its features, uncompressed CSV."""
    return _run(spark, source, ["DailyFeatureGroup"], target=target, overwrite=overwrite)


def second_feature_group_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The second group alone: hourly steps."""
    return _run(spark, source, ["HourlyFeatureGroup"], target=target, overwrite=overwrite)


def all_feature_groups_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Both groups: all three results, step readings read once."""
    return _run(spark, source, ["DailyFeatureGroup", "HourlyFeatureGroup"], target=target, overwrite=overwrite)


def named_feature_run(
    spark: SparkSession,
    source: str,
    feature_names: Sequence[str] = ("StepCountPerDay",),
    groups: Sequence[str] = ("DailyFeatureGroup", "HourlyFeatureGroup"),
    target: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Only the features picked by name within the chosen groups."""
    return _run(spark, source, groups, feature_names=feature_names, target=target, overwrite=overwrite)


def compressed_feature_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The default run writing gzip-compressed CSV result folders."""
    return _run(spark, source, ["DailyFeatureGroup"], target=target, compress=True, overwrite=overwrite)


def database_feature_export(
    spark: SparkSession, source: str, url: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """The default run writing into database tables named after the results.

    ``url`` and ``properties`` (user, password, driver, ...) are the
    connection settings; a second run replaces the tables' rows.
    """
    out = RunOutput(jdbc_url=url, jdbc_properties=properties or {})
    return run_features(spark, source, out, groups=["DailyFeatureGroup"])


def feature_results(
    spark: SparkSession, target: str, charging_name: str = "phone_battery_charging_duration", steps_name: str = "step_count_per_day"
) -> DataFrame:
    """A run's daily charging time and steps under ``target``, as rows of result, user_id, date and value."""
    charging = sinks.read_csv_result(spark, sinks.result_path(target, charging_name), CHARGING_DURATION_SCHEMA)
    steps_ = sinks.read_csv_result(spark, sinks.result_path(target, steps_name), STEPS_PER_DAY_SCHEMA)
    named = lambda df, name, value: df.select(F.lit(name).alias("result"), "user_id", "date", F.col(value).alias("value"))
    return named(charging, charging_name, "duration_us").union(named(steps_, steps_name, "steps"))


def csv_export_feature_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """The default run over folders of gzip CSV exports; returns the rows of its result folders."""
    target = target or fresh_folder(spark, "run")
    run_features(spark, source, RunOutput(target=target, overwrite=overwrite), reader=read_csv_variable)
    return feature_results(spark, target)


def participant_day_table(spark: SparkSession, source: str) -> DataFrame:
    """Charging minutes and steps side by side, one row per participant and day that has either."""
    charging = battery.phone_battery_charging_duration(battery_readings(spark, source))
    charging = charging.select("user_id", "date", F.col("duration_minutes").alias("charging_minutes"))
    return charging.join(steps.step_count_per_day(step_readings(spark, source)), ["user_id", "date"], "full")


def charging_sessions(spark: SparkSession, source: str) -> DataFrame:
    return timelines.charging_sessions(battery_readings(spark, source))


def steps_with_battery_state(spark: SparkSession, source: str) -> DataFrame:
    return timelines.steps_with_battery_state(battery_readings(spark, source), step_readings(spark, source))


def data_coverage_per_day(spark: SparkSession, source: str) -> DataFrame:
    return timelines.data_coverage_per_day(battery_readings(spark, source), step_readings(spark, source))


def study_week_report(spark: SparkSession, source: str) -> DataFrame:
    """Participants, participant-days and median daily steps and charging minutes per project and week.

    Weeks start on Monday.  A participant counts in every project that any of their
    readings names.
    """
    named = [r.select("user_id", "project_id") for r in (battery_readings(spark, source), step_readings(spark, source))]
    members = named[0].union(named[1]).dropna().distinct()
    days = participant_day_table(spark, source).join(members, "user_id")
    return days.groupBy("project_id", F.trunc("date", "week").alias("week_start")).agg(
        F.count_distinct("user_id").alias("participants"), F.count("*").alias("participant_days"),
        F.median("steps").alias("median_steps"), F.median("charging_minutes").alias("median_charging_minutes"),
    )
