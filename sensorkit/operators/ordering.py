"""Per-user positions in (time, input order), without one task per user.

``row_number() OVER (PARTITION BY user ORDER BY ts, seq)`` would put a busy
user's whole history in one task.  As for the gaps, the rows are numbered
within ``(user, time bucket)`` and shifted by the number of the user's rows
in earlier buckets, taken from a running sum over a small per-bucket count
table.  Positions run 1 to n per user without gaps for any bucket width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.operators.gaps import BUCKET, DEFAULT_BUCKET_US, _ensure_bucket


def positions_within_user(
    df: DataFrame,
    user: str = "user_id",
    time: str = "ts_us",
    order: str = "seq",
    out: str = "position",
    bucket_us: int = DEFAULT_BUCKET_US,
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within its user."""
    df = _ensure_bucket(df, time, bucket_us)
    within = Window.partitionBy(user, BUCKET).orderBy(F.col(time).asc(), F.col(order).asc())
    numbered = df.withColumn("_rank", F.row_number().over(within))
    counts = df.groupBy(user, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (
        Window.partitionBy(user)
        .orderBy(F.col(BUCKET).asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.select(
        user, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(offsets, on=[user, BUCKET], how="left")
    return joined.withColumn(out, (F.col("_offset") + F.col("_rank")).cast("long")).drop(
        "_rank", "_offset"
    )
