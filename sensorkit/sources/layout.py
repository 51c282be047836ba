"""Where each variable's export files live under a source folder.

A source folder holds one dataset per table, named after it:

    <source>/android_phone_battery_level.parquet
    <source>/android_phone_step_count.parquet
    <source>/android_phone_step_count_legacy.parquet

(each may be a single Parquet file or a folder of them).  The step variable
combines the current and the legacy layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorkit.sources.schemas import BATTERY_VARIABLE, STEP_LEGACY_TABLE, STEP_VARIABLE
from sensorkit.sources.tables import read_battery_table, read_step_tables

VARIABLES = (BATTERY_VARIABLE, STEP_VARIABLE)


def table_path(source: str, table: str) -> str:
    return f"{source.rstrip('/')}/{table}.parquet"


def read_variable(spark: SparkSession, source: str, variable: str) -> DataFrame:
    """Typed readings of one variable from a source folder of Parquet tables."""
    if variable == BATTERY_VARIABLE:
        return read_battery_table(spark, table_path(source, BATTERY_VARIABLE))
    if variable == STEP_VARIABLE:
        return read_step_tables(
            spark, table_path(source, STEP_VARIABLE), table_path(source, STEP_LEGACY_TABLE)
        )
    raise KeyError(f"unknown variable {variable!r}; known: {', '.join(VARIABLES)}")
