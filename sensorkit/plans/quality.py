"""Delivery validation: how many raw readings each feature would discard.

For each variable, rows are counted by the first reason that discards them:

``null_user``  no user id;
``null_time``  a user but no reading time;
``duplicate``  user and time present, but the row repeats an earlier one in
               the variable's dedup key (rows minus distinct keys).

The keys are (user, time, battery level) for battery readings and
(user, time, steps) for steps of both layouts together, nulls equal.  One
aggregation per variable: rows are grouped by the full key (combined
map-side), then the groups are summed into the three counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REASONS = ("null_user", "null_time", "duplicate")


def drop_counts(readings: DataFrame, variable: str, key: Sequence[str]) -> DataFrame:
    """Three rows (variable, reason, rows) for one variable's typed readings."""
    groups = readings.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    user_null = F.col(key[0]).isNull()
    time_null = F.col(key[1]).isNull()
    totals = groups.agg(
        F.coalesce(F.sum(F.when(user_null, F.col("_n"))), F.lit(0)).alias("null_user"),
        F.coalesce(F.sum(F.when(~user_null & time_null, F.col("_n"))), F.lit(0)).alias("null_time"),
        F.coalesce(F.sum(F.when(~user_null & ~time_null, F.col("_n") - 1)), F.lit(0)).alias("duplicate"),
    )
    stacked = F.expr(
        "stack(3, 'null_user', null_user, 'null_time', null_time, 'duplicate', duplicate) AS (reason, rows)"
    )
    return totals.select(F.lit(variable).alias("variable"), stacked).select(
        "variable", "reason", F.col("rows").cast("long").alias("rows")
    )


def reading_drop_summary(battery: DataFrame, steps: DataFrame) -> DataFrame:
    """Six rows: discarded battery and step readings by reason."""
    b = drop_counts(battery, "battery", ["user_id", "ts_us", "battery_level"])
    s = drop_counts(steps, "steps", ["user_id", "ts_us", "steps"])
    return b.unionByName(s)
