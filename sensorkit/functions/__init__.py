"""Column expressions used by the readers and features."""

from sensorkit.functions.timecols import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    date_of,
    epoch_seconds_to_micros,
    hour_of,
    instant_to_micros,
    micros_to_timestamp,
    nan_to_null,
)
from sensorkit.functions.parsing import whole_number_text

__all__ = [
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
    "MICROS_PER_MINUTE",
    "date_of",
    "epoch_seconds_to_micros",
    "hour_of",
    "instant_to_micros",
    "micros_to_timestamp",
    "nan_to_null",
    "whole_number_text",
]
