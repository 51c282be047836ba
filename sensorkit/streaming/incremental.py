"""Batch merge of one delivery of step files into a stored daily steps table.

``merge_step_delivery`` is run once per delivery (a set of export files, in
either layout).  It shares the merge of the streaming job: readings that were
merged before are dropped, and the sums of the others are added to the stored
totals.  So a repeated delivery changes nothing and deliveries may come in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorkit.sources.tables import read_step_tables
from sensorkit.streaming.steps import merge_step_readings, read_step_result


def merge_step_delivery(
    spark: SparkSession,
    state_dir: str,
    current_files: Sequence[str] = (),
    legacy_files: Sequence[str] = (),
) -> int:
    """Merge the delivery's Parquet files; returns the number of readings not seen before."""
    readings = read_step_tables(spark, list(current_files) or None, list(legacy_files) or None)
    return merge_step_readings(spark, readings, state_dir, "day")


def read_daily_steps(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored daily steps table: user_id, date, steps."""
    return read_step_result(spark, state_dir, "day")
