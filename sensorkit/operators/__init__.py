"""Reusable DataFrame operators behind the features."""

from sensorkit.operators.aggregates import sum_or_zero, with_minutes
from sensorkit.operators.dedup import distinct_readings, drop_unkeyed, first_copy_wins
from sensorkit.operators.gaps import DEFAULT_BUCKET_US, gaps_to_next, gaps_to_previous, time_bucket
from sensorkit.operators.ordering import positions_within_user

__all__ = [
    "DEFAULT_BUCKET_US",
    "distinct_readings",
    "drop_unkeyed",
    "first_copy_wins",
    "gaps_to_next",
    "gaps_to_previous",
    "positions_within_user",
    "sum_or_zero",
    "time_bucket",
    "with_minutes",
]
