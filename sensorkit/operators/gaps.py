"""Time to a user's next (or previous) reading, split to survive skewed users.

A reading's state lasts until the same user's next reading.  The plain
formulation, ``lead(ts) OVER (PARTITION BY user ORDER BY ts, seq)``, sends a
user's whole history to one task, and one bench device can hold a large
share of all rows.  Here the window is partitioned by ``(user, time bucket)``
instead, so a busy user is spread over as many tasks as it has buckets:

1. Within each ``(user, bucket)`` the next reading comes from ``lead``.
2. The last reading of a bucket is closed by the first reading of the user's
   next non-empty bucket.  That boundary comes from a small table with one
   row per ``(user, bucket)`` (its first time), on which ``lead`` runs per
   user, and is joined back on ``(user, bucket)``.

The result is identical for any bucket width; the width only trades the
size of the boundary table against the largest window partition.  The
boundary table is an aggregate, so Spark combines it map-side before its
small shuffle.  When the input is already hash-partitioned on
``(user, bucket)`` (see ``partition_by_user_bucket``), the windows and the
join reuse that partitioning and the readings are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.functions.timecols import MICROS_PER_HOUR

DEFAULT_BUCKET_US = MICROS_PER_HOUR
BUCKET = "_bucket"


def time_bucket(time: str = "ts_us", bucket_us: int = DEFAULT_BUCKET_US) -> Column:
    """Bucket number of a microsecond time: exact floor division, monotone in time."""
    n = F.lit(int(bucket_us))
    t = F.col(time)
    return ((t - F.pmod(t, n)) / n).cast("long")


def partition_by_user_bucket(
    df: DataFrame, user: str = "user_id", time: str = "ts_us", bucket_us: int = DEFAULT_BUCKET_US
) -> DataFrame:
    """Add the time bucket and hash-partition on ``(user, bucket)``.

    All later per-user work (dedup, gaps, positions) runs inside this one
    partitioning.  Readings that have the bucket already come from a table that
    is stored this way and stay where they are.
    """
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, time_bucket(time, bucket_us)).repartition(user, BUCKET)


def _ensure_bucket(df: DataFrame, time: str, bucket_us: int) -> DataFrame:
    if BUCKET in df.columns:
        return df
    return df.withColumn(BUCKET, time_bucket(time, bucket_us))


def gaps_to_next(
    df: DataFrame,
    user: str = "user_id",
    time: str = "ts_us",
    order: str = "seq",
    out: str = "gap_us",
    bucket_us: int = DEFAULT_BUCKET_US,
    boundary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: microseconds to the user's next row in (time, order) order.

    The next row at the same instant gives 0; the user's last row gives null.
    ``boundary_source`` may supply the rows the per-bucket first times are
    taken from, when a cheaper frame with the same ``(user, bucket, min time)``
    exists (for instance the rows before a dedup that never empties a
    bucket); by default it is ``df`` itself.
    """
    df = _ensure_bucket(df, time, bucket_us)
    within = Window.partitionBy(user, BUCKET).orderBy(F.col(time).asc(), F.col(order).asc())
    inner = df.withColumn("_next", F.lead(time).over(within))
    src = _ensure_bucket(boundary_source, time, bucket_us) if boundary_source is not None else df
    firsts = src.groupBy(user, BUCKET).agg(F.min(time).alias("_first"))
    across = Window.partitionBy(user).orderBy(F.col(BUCKET).asc())
    following = firsts.select(
        user, BUCKET, F.lead("_first").over(across).alias("_following")
    )
    joined = inner.join(following, on=[user, BUCKET], how="left")
    gap = F.coalesce(F.col("_next"), F.col("_following")) - F.col(time)
    return joined.withColumn(out, gap.cast("long")).drop("_next", "_following")


def gaps_to_previous(
    df: DataFrame,
    user: str = "user_id",
    time: str = "ts_us",
    order: str = "seq",
    out: str = "gap_us",
    bucket_us: int = DEFAULT_BUCKET_US,
    boundary_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: microseconds since the user's previous row in (time, order) order.

    The previous row at the same instant gives 0; the user's first row gives
    null.  Mirrors ``gaps_to_next`` with ``lag`` and per-bucket last times.
    """
    df = _ensure_bucket(df, time, bucket_us)
    within = Window.partitionBy(user, BUCKET).orderBy(F.col(time).asc(), F.col(order).asc())
    inner = df.withColumn("_prev", F.lag(time).over(within))
    src = _ensure_bucket(boundary_source, time, bucket_us) if boundary_source is not None else df
    lasts = src.groupBy(user, BUCKET).agg(F.max(time).alias("_last"))
    across = Window.partitionBy(user).orderBy(F.col(BUCKET).asc())
    preceding = lasts.select(user, BUCKET, F.lag("_last").over(across).alias("_preceding"))
    joined = inner.join(preceding, on=[user, BUCKET], how="left")
    gap = F.col(time) - F.coalesce(F.col("_prev"), F.col("_preceding"))
    return joined.withColumn(out, gap.cast("long")).drop("_prev", "_preceding")
