"""Duplicate removal for re-sent readings.

Two flavours, matching the two kinds of feature:

* ``first_copy_wins`` keeps, among rows equal in a key, the first in input
  order (smallest ``seq``), so the payload columns of that copy survive.  It
  runs inside an existing hash partitioning on (user, time bucket), which the
  gap operators reuse, so dedup and gaps share one shuffle.
* ``distinct_readings`` keeps one row per key when the key covers every
  column used later; any survivor will do.  It is a plain aggregation, so
  Spark combines copies map-side before the shuffle and spreads a hot user
  over all reducers by hashing the whole key.

Keys compare nulls as equal, like a group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def drop_unkeyed(df: DataFrame, user: str = "user_id", time: str = "ts_us") -> DataFrame:
    """Drop readings that have no user or no time; they belong to no series."""
    return df.where(F.col(user).isNotNull() & F.col(time).isNotNull())


def first_copy_wins(df: DataFrame, key: Sequence[str], order: str = "seq") -> DataFrame:
    """Keep the first row (by ``order``) of every group of rows equal in ``key``."""
    w = Window.partitionBy(*key).orderBy(F.col(order).asc())
    return df.withColumn("_copy", F.row_number().over(w)).where(F.col("_copy") == 1).drop("_copy")


def distinct_readings(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` (the other columns are dropped)."""
    return df.select(*key).distinct()
