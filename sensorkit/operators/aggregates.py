"""Aggregates with the features' null rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE_F = 60_000_000.0


def sum_or_zero(c: str | Column) -> Column:
    """Sum that skips nulls and gives 0 (not null) when every value is null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("long")


def with_minutes(df: DataFrame, micros: str = "duration_us", out: str = "duration_minutes") -> DataFrame:
    """Add fractional minutes computed once from a summed microsecond total."""
    return df.withColumn(out, F.col(micros).cast("double") / F.lit(MICROS_PER_MINUTE_F))
