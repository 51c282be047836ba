"""Readers for the export tables stored as Parquet.

Each reader binds columns by name with the layout's declared schema (a file
lacking a column gives nulls, extra columns are ignored), converts times to
zone-free UTC timestamps, turns NaN into null and attaches the input position
``seq``.  Besides the public columns every reader returns ``ts_us``, the
reading time in microseconds, which the operators compute with.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.functions import (
    epoch_seconds_to_micros,
    instant_to_micros,
    micros_to_timestamp,
    nan_to_null,
    whole_number_text,
)
from sensorkit.sources.positions import attach_seq, parquet_position_columns
from sensorkit.sources.schemas import (
    BATTERY_COLUMNS,
    BATTERY_RAW,
    STEP_COLUMNS,
    STEP_LEGACY_RAW,
    STEP_RAW,
)

PathLike = str | Sequence[str]


def _paths(path: PathLike) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def _scan_parquet(spark: SparkSession, path: PathLike, schema, recursive: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    reader = spark.read.schema(schema).options(**(options or {}))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.parquet(*_paths(path))
    scanned = raw.select(*[F.col(f.name) for f in schema.fields], *parquet_position_columns())
    return attach_seq(spark, scanned, raw.inputFiles())


def typed_battery(raw: DataFrame) -> DataFrame:
    """Raw battery columns (plus ``seq``) to typed battery readings."""
    ts_us = epoch_seconds_to_micros(F.col("reading_time"))
    return raw.select(
        F.col("project_id").cast("string").alias("project_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("source_id").cast("string").alias("source_id"),
        micros_to_timestamp(ts_us).alias("ts"),
        micros_to_timestamp(epoch_seconds_to_micros(F.col("time_received"))).alias("time_received"),
        nan_to_null(F.col("battery_level").cast("double")).alias("battery_level"),
        F.col("is_plugged").cast("boolean").alias("is_plugged"),
        F.col("status").cast("string").alias("status"),
        F.col("seq"),
        ts_us.alias("ts_us"),
    )


def typed_steps_current(raw: DataFrame) -> DataFrame:
    """Raw current-layout step columns (plus ``seq``) to typed step readings."""
    ts_us = epoch_seconds_to_micros(F.col("reading_time"))
    return raw.select(
        F.lit("current").alias("layout"),
        F.col("project_id").cast("string").alias("project_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.col("source_id").cast("string").alias("source_id"),
        micros_to_timestamp(ts_us).alias("ts"),
        micros_to_timestamp(epoch_seconds_to_micros(F.col("time_received"))).alias("time_received"),
        F.col("steps").cast("long").alias("steps"),
        F.col("seq"),
        ts_us.alias("ts_us"),
    )


def typed_steps_legacy(raw: DataFrame) -> DataFrame:
    """Raw legacy step columns (plus ``seq``) to typed step readings."""
    ts_us = instant_to_micros(F.col("reading_time"))
    return raw.select(
        F.lit("legacy").alias("layout"),
        F.col("project_id").cast("string").alias("project_id"),
        F.col("user_id").cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("source_id"),
        micros_to_timestamp(ts_us).alias("ts"),
        F.lit(None).cast("timestamp_ntz").alias("time_received"),
        whole_number_text(F.col("steps").cast("string")).alias("steps"),
        F.col("seq"),
        ts_us.alias("ts_us"),
    )


def read_battery_table(spark: SparkSession, path: PathLike, recursive: bool = False, options: Mapping[str, str] | None = None) -> DataFrame:
    """Battery readings from Parquet export files.

    Columns: the typed battery columns (``BATTERY_READINGS``) and ``ts_us``.
    With ``recursive`` every Parquet file below the path is read.  ``options``
    are Hadoop settings for this read only.
    """
    scan = _scan_parquet(spark, path, BATTERY_RAW, recursive, options)
    return typed_battery(scan).select(*BATTERY_COLUMNS, "ts_us")


def read_step_tables(
    spark: SparkSession, current: PathLike | None, legacy: PathLike | None
) -> DataFrame:
    """Step readings of both layouts as one table, combined by column name.

    ``seq`` is the input position within a layout.  Either layout may be
    omitted (``None``).
    """
    parts = []
    if current is not None:
        parts.append(typed_steps_current(_scan_parquet(spark, current, STEP_RAW)))
    if legacy is not None:
        parts.append(typed_steps_legacy(_scan_parquet(spark, legacy, STEP_LEGACY_RAW)))
    if not parts:
        raise ValueError("no step input given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*STEP_COLUMNS, "ts_us")
