"""Features that follow a participant's readings through time, across both sensors.

Like gaps and positions, they work within (user, time bucket) and carry what must
cross buckets in small tables with a row per user and bucket, so that a busy phone is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorkit.functions import date_of, hour_of, micros_to_timestamp
from sensorkit.functions.timecols import MICROS_PER_DAY
from sensorkit.operators import drop_unkeyed, first_copy_wins, gaps_to_next
from sensorkit.operators.gaps import BUCKET, partition_by_user_bucket
from sensorkit.plans.battery import CHARGING, kept_by_bucket


def _earlier_buckets() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def charging_sessions(readings: DataFrame) -> DataFrame:
    """Each time a phone was on charge: one row per longest run of successive readings with status ``CHARGING``.

    A session ends with the user's next reading, or with its own last one if none
    follows (``ended`` is false).  ``session`` numbers a user's sessions from 1.
    """
    within = Window.partitionBy("user_id", BUCKET).orderBy("ts_us", "seq")
    on = F.coalesce(F.col("status") == CHARGING, F.lit(False))
    gaps = gaps_to_next(kept_by_bucket(readings).withColumn("on", on))
    marked = gaps.withColumn("before", F.lag("on").over(within))
    # Only a bucket's first reading doesn't know from its own bucket whether the phone was on charge before.
    place = F.struct("ts_us", "seq")
    buckets = marked.groupBy("user_id", BUCKET).agg(
        F.count_if(F.col("on") & ~F.col("before")).alias("starts"), F.min_by("on", place).alias("first_on"), F.max_by("on", place).alias("last_on")
    )
    by_bucket = Window.partitionBy("user_id").orderBy(BUCKET)
    buckets = buckets.withColumn("on_before", F.coalesce(F.lag("last_on").over(by_bucket), F.lit(False)))
    starts = F.col("starts") + (F.col("first_on") & ~F.col("on_before")).cast("int")
    offsets = buckets.select("user_id", BUCKET, "on_before", F.coalesce(F.sum(starts).over(_earlier_buckets()), F.lit(0)).alias("offset"))

    begins = F.col("on") & ~F.coalesce("before", "on_before")
    numbered = marked.join(offsets, ["user_id", BUCKET]).withColumn("session", F.col("offset") + F.sum(begins.cast("long")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    first, last = F.min_by(F.struct("ts_us", "battery_level"), place), F.max_by(F.struct("ts_us", "battery_level", "gap_us"), place)
    sessions = numbered.where("on").groupBy("user_id", "session").agg(first.alias("first"), last.alias("last"))
    end = F.col("last.ts_us") + F.coalesce("last.gap_us", F.lit(0))
    return sessions.select(
        "user_id", "session", micros_to_timestamp(F.col("first.ts_us")).alias("start_ts"), micros_to_timestamp(end).alias("end_ts"),
        F.col("last.gap_us").isNotNull().alias("ended"), (end - F.col("first.ts_us")).alias("duration_us"),
        F.col("first.battery_level").alias("start_level"), F.col("last.battery_level").alias("last_level"),
    )


def steps_with_battery_state(battery: DataFrame, steps: DataFrame) -> DataFrame:
    """Each distinct step reading with the latest battery reading that the same phone had sent by then.

    Of several battery readings at one instant, the last in input order counts.  Without
    an earlier one the battery columns are null.
    """
    state = battery.select("user_id", "ts_us", F.struct("ts_us", "seq", "battery_level", "status").alias("state"), F.lit(None).cast("long").alias("steps"))
    walked = steps.select("user_id", "ts_us", F.lit(None).cast(state.schema["state"].dataType).alias("state"), "steps")
    both = partition_by_user_bucket(drop_unkeyed(state.withColumn("is_step", F.lit(0)).union(walked.withColumn("is_step", F.lit(1)))))
    both = both.withColumns({"level": F.col("state.battery_level"), "seq": F.col("state.seq")})
    both = first_copy_wins(both, ["user_id", BUCKET, "ts_us", "is_step", "level", "steps"])
    so_far = Window.partitionBy("user_id", BUCKET).orderBy("ts_us", "is_step", "seq").rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("latest", F.last("state", ignorenulls=True).over(so_far)).where("is_step = 1")
    ends = both.groupBy("user_id", BUCKET).agg(F.max_by("state", F.struct("state.ts_us", "state.seq")).alias("end"))
    earlier = ends.select("user_id", BUCKET, F.last("end", ignorenulls=True).over(_earlier_buckets()).alias("earlier"))
    found = latest.join(earlier, ["user_id", BUCKET]).withColumn("latest", F.coalesce("latest", "earlier"))
    return found.select(
        "user_id", micros_to_timestamp(F.col("ts_us")).alias("ts"), "steps", micros_to_timestamp(F.col("latest.ts_us")).alias("battery_ts"), "latest.battery_level", "latest.status"
    )


def data_coverage_per_day(battery: DataFrame, steps: DataFrame) -> DataFrame:
    """How completely each phone reported on each UTC date that has a reading of either sensor.

    ``battery_hours`` and ``step_hours``: hours of the date with such a reading; ``longest_gap_us``:
    the longest time without any, also at the date's start and end; ``missing_days``: whole
    dates without any since the user's previous row, null for the first.
    """
    readings = battery.select("user_id", "ts_us", F.lit(1).alias("battery")).union(steps.select("user_id", "ts_us", F.lit(0)))
    timed = drop_unkeyed(readings).withColumns({"date": date_of(F.col("ts_us")), "at": F.pmod("ts_us", F.lit(MICROS_PER_DAY))})
    in_day = Window.partitionBy("user_id", "date").orderBy("at")
    gaps = timed.withColumn("gap", F.col("at") - F.coalesce(F.lag("at").over(in_day), F.lit(0)))
    hour = F.call_function("shiftleft", F.lit(1), hour_of(F.col("ts_us")))  # a bit for each hour
    hours = lambda battery: F.coalesce(F.bit_count(F.bit_or(F.when(F.col("battery") == battery, hour))), F.lit(0)).cast("int")
    days = gaps.groupBy("user_id", "date").agg(
        hours(1).alias("battery_hours"), hours(0).alias("step_hours"), F.greatest(F.max("gap"), MICROS_PER_DAY - F.max("at")).alias("longest_gap_us")
    )
    previous = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    return days.withColumn("missing_days", (F.date_diff("date", previous) - 1).cast("int"))
