"""Step features: readings of both export layouts, deduplicated and summed.

Rules:

* Readings without a user or a time are dropped.
* Readings equal in (user, time, steps), nulls equal, count once, within or
  across layouts; two different counts at one instant both count.
* Steps are increments, summed as sent; a bucket whose counts are all null
  sums to 0.  Days and hours are UTC; a bucket includes its start.

Dedup is an aggregation on the full key, so copies are combined map-side
and a busy user is spread over every reducer; the hourly and daily sums are
partially aggregated before their own small shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorkit.functions import date_of, hour_of, micros_to_timestamp
from sensorkit.operators import distinct_readings, drop_unkeyed, sum_or_zero

DEDUP_KEY = ["user_id", "ts_us", "steps"]


def dedup_steps(readings: DataFrame) -> DataFrame:
    """Distinct step readings: user_id, ts_us, steps."""
    return distinct_readings(drop_unkeyed(readings), DEDUP_KEY)


def step_readings_dedup(readings: DataFrame) -> DataFrame:
    """Distinct step readings with a timestamp: user_id, ts, steps."""
    return dedup_steps(readings).select(
        "user_id", micros_to_timestamp(F.col("ts_us")).alias("ts"), "steps"
    )


def steps_per_hour_from_dedup(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy(
        "user_id",
        date_of(F.col("ts_us")).alias("date"),
        hour_of(F.col("ts_us")).alias("hour"),
    ).agg(sum_or_zero("steps").alias("steps"))


def steps_per_day_from_dedup(dedup: DataFrame) -> DataFrame:
    return dedup.groupBy("user_id", date_of(F.col("ts_us")).alias("date")).agg(
        sum_or_zero("steps").alias("steps")
    )


def steps_per_day_from_hours(hourly: DataFrame) -> DataFrame:
    """Daily totals from hourly totals; equal to summing the readings per day."""
    return hourly.groupBy("user_id", "date").agg(F.sum("steps").cast("long").alias("steps"))


def step_count_per_day(readings: DataFrame) -> DataFrame:
    """Steps per participant and UTC day."""
    return steps_per_day_from_dedup(dedup_steps(readings))


def step_count_per_hour(readings: DataFrame) -> DataFrame:
    """Steps per participant, UTC day and hour."""
    return steps_per_hour_from_dedup(dedup_steps(readings))


DAILY_STEPS_SCHEMA = "user_id string, date date, steps bigint"


def daily_steps_body(readings: "pd.DataFrame") -> "pd.DataFrame":
    """Daily steps of one participant, written in pandas.

    Receives the participant's cleaned readings (``user_id``, ``ts`` as a
    naive UTC datetime, ``steps``) and returns one row per UTC date holding a
    reading; all-null days sum to 0.
    """
    import pandas as pd

    if readings.empty:
        return pd.DataFrame({"user_id": [], "date": [], "steps": []})
    days = pd.to_datetime(readings["ts"]).dt.floor("D")
    totals = readings["steps"].groupby(days).sum(min_count=0)
    return pd.DataFrame(
        {
            "user_id": readings["user_id"].iloc[0],
            "date": totals.index.date,
            "steps": totals.to_numpy().astype("int64"),
        }
    )


def daily_steps_in_batches(history: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``daily_steps_body`` for a participant's readings in time order, a batch at a time."""
    last = None
    for readings in history:
        days = daily_steps_body(readings)
        if last is not None and len(days) and days["date"].iloc[0] == last["date"].iloc[0]:
            days.loc[days.index[0], "steps"] += last["steps"].iloc[0]
        elif last is not None:
            yield last
        yield days.iloc[:-1]
        last = days.iloc[-1:]
    if last is not None:
        yield last


def step_count_per_day_per_user_function(readings: DataFrame) -> DataFrame:
    """Daily steps computed by a pandas function on each user's whole cleaned history, however long."""
    from sensorkit.operators.per_user import apply_per_user_in_batches

    return apply_per_user_in_batches(step_readings_dedup(readings), daily_steps_in_batches, DAILY_STEPS_SCHEMA, ["ts"])
