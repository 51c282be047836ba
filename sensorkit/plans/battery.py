"""Battery features: dedup, state durations and charging time.

Rules, shared by every battery result:

* Readings without a user or a time are dropped.
* Among readings equal in (user, time, battery level), nulls equal, the first
  in input order is kept, with its status; status is not part of the key.
* A kept reading's state lasts until the same user's next kept reading in
  (time, input order) order, whatever that reading's status (even null).
  A reading followed by one at the same instant lasts 0; the last lasts
  for an unknown time (null gap).
* A duration counts wholly on the UTC date (or hour) it starts, uncapped.
* Sums skip null gaps and give 0 when every gap is null.

The whole chain runs on one hash partitioning of the readings on
``(user, time bucket)``: dedup, the gap window and the per-bucket boundary
join never reshuffle the readings; only small aggregates move afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.functions import date_of, hour_of
from sensorkit.operators import (
    DEFAULT_BUCKET_US,
    drop_unkeyed,
    first_copy_wins,
    gaps_to_next,
    gaps_to_previous,
    positions_within_user,
    sum_or_zero,
    with_minutes,
)
from sensorkit.operators.gaps import BUCKET, partition_by_user_bucket

CHARGING = "CHARGING"
DEDUP_KEY = ["user_id", "ts_us", "battery_level"]


def _partitioned(readings: DataFrame, bucket_us: int) -> DataFrame:
    return partition_by_user_bucket(drop_unkeyed(readings), bucket_us=bucket_us)


def _boundary_rows(readings: DataFrame) -> DataFrame:
    # Per-bucket first and last times are the same before and after dedup, so
    # the small boundary table is aggregated from the unshuffled readings:
    # Spark combines it map-side and shuffles one row per (user, bucket).
    return drop_unkeyed(readings).select("user_id", "ts_us", *[c for c in readings.columns if c == BUCKET])


def _dedup(part: DataFrame) -> DataFrame:
    # The bucket is a function of the time, so adding it to the key changes
    # nothing but lets the window reuse the (user, bucket) partitioning.
    return first_copy_wins(part, ["user_id", BUCKET, "ts_us", "battery_level"])


def kept_by_bucket(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Kept battery readings in their (user, time bucket) partitioning, with the bucket."""
    return _dedup(_partitioned(readings, bucket_us))


def dedup_battery(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Kept battery readings: user_id, ts, battery_level, status, is_plugged, seq, ts_us."""
    kept = kept_by_bucket(readings, bucket_us)
    return kept.select("user_id", "ts", "battery_level", "status", "is_plugged", "seq", "ts_us")


def battery_gaps(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Kept battery readings with ``gap_us`` to the user's next kept reading.

    Columns: user_id, ts, battery_level, status, is_plugged, seq, ts_us, gap_us.
    """
    kept = kept_by_bucket(readings, bucket_us)
    with_gaps = gaps_to_next(kept, bucket_us=bucket_us, boundary_source=_boundary_rows(readings))
    return with_gaps.select(
        "user_id", "ts", "battery_level", "status", "is_plugged", "seq", "ts_us", "gap_us"
    )


def battery_gaps_to_previous(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Kept battery readings with ``gap_us`` since the user's previous kept reading."""
    kept = kept_by_bucket(readings, bucket_us)
    with_gaps = gaps_to_previous(kept, bucket_us=bucket_us, boundary_source=_boundary_rows(readings))
    return with_gaps.select("user_id", "ts", "battery_level", "status", "ts_us", "gap_us")


def ordered_battery(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Kept battery readings with their 1-based position within the user."""
    kept = kept_by_bucket(readings, bucket_us)
    ranked = positions_within_user(kept, bucket_us=bucket_us)
    return ranked.select("user_id", "position", "ts", "battery_level", "status")


def status_duration_per_day(gaps: DataFrame) -> DataFrame:
    """Time in every non-null status per user and UTC date, from ``battery_gaps`` rows."""
    out = (
        gaps.where(F.col("status").isNotNull())
        .groupBy("user_id", date_of(F.col("ts_us")).alias("date"), "status")
        .agg(sum_or_zero("gap_us").alias("duration_us"))
    )
    return with_minutes(out).select("user_id", "date", "status", "duration_us", "duration_minutes")


def charging_duration_per_day(gaps: DataFrame) -> DataFrame:
    """Charging time per user and UTC date (status exactly ``CHARGING``)."""
    out = (
        gaps.where(F.col("status") == F.lit(CHARGING))
        .groupBy("user_id", date_of(F.col("ts_us")).alias("date"))
        .agg(sum_or_zero("gap_us").alias("duration_us"))
        .withColumn("status", F.lit(CHARGING))
    )
    return with_minutes(out).select("user_id", "date", "status", "duration_us", "duration_minutes")


def charging_duration_per_hour(gaps: DataFrame) -> DataFrame:
    """Charging time per user, UTC date and hour in which each interval starts."""
    out = (
        gaps.where(F.col("status") == F.lit(CHARGING))
        .groupBy(
            "user_id",
            date_of(F.col("ts_us")).alias("date"),
            hour_of(F.col("ts_us")).alias("hour"),
        )
        .agg(sum_or_zero("gap_us").alias("duration_us"))
    )
    return with_minutes(out).select("user_id", "date", "hour", "duration_us", "duration_minutes")


def phone_battery_charging_duration(readings: DataFrame, bucket_us: int = DEFAULT_BUCKET_US) -> DataFrame:
    """Daily charging time per participant from typed battery readings."""
    return charging_duration_per_day(battery_gaps(readings, bucket_us))
