"""Declared schemas of the export layouts and of the typed readings."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BATTERY_VARIABLE = "android_phone_battery_level"
STEP_VARIABLE = "android_phone_step_count"
STEP_LEGACY_TABLE = "android_phone_step_count_legacy"

# Raw battery export, bound by column name.
BATTERY_RAW = StructType(
    [
        StructField("project_id", StringType()),
        StructField("user_id", StringType()),
        StructField("source_id", StringType()),
        StructField("reading_time", DoubleType()),
        StructField("time_received", DoubleType()),
        StructField("battery_level", DoubleType()),
        StructField("is_plugged", BooleanType()),
        StructField("status", StringType()),
    ]
)

# Raw step export, current layout.
STEP_RAW = StructType(
    [
        StructField("project_id", StringType()),
        StructField("user_id", StringType()),
        StructField("source_id", StringType()),
        StructField("reading_time", DoubleType()),
        StructField("time_received", DoubleType()),
        StructField("steps", LongType()),
    ]
)

# Raw step export, legacy layout: a UTC instant and steps as text.
STEP_LEGACY_RAW = StructType(
    [
        StructField("user_id", StringType()),
        StructField("reading_time", TimestampType()),
        StructField("steps", StringType()),
        StructField("project_id", StringType()),
    ]
)

# Typed battery readings, as every battery feature sees them.
BATTERY_READINGS = StructType(
    [
        StructField("project_id", StringType()),
        StructField("user_id", StringType()),
        StructField("source_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("time_received", TimestampNTZType()),
        StructField("battery_level", DoubleType()),
        StructField("is_plugged", BooleanType()),
        StructField("status", StringType()),
        StructField("seq", LongType()),
    ]
)

# Typed step readings of both layouts.
STEP_READINGS = StructType(
    [
        StructField("layout", StringType()),
        StructField("project_id", StringType()),
        StructField("user_id", StringType()),
        StructField("source_id", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("time_received", TimestampNTZType()),
        StructField("steps", LongType()),
        StructField("seq", LongType()),
    ]
)

BATTERY_COLUMNS = [f.name for f in BATTERY_READINGS.fields]
STEP_COLUMNS = [f.name for f in STEP_READINGS.fields]
