"""Zone-free time columns.

Readings carry epoch seconds (a double with a millisecond fraction) or a UTC
instant.  Internally every reading time is kept twice: as ``ts_us``, a long
count of microseconds since 1970-01-01 UTC, which gaps and buckets are computed
from with plain integer arithmetic, and as ``ts``, a ``timestamp_ntz`` holding
the UTC wall-clock time for output.  Nothing here depends on
``spark.sql.session.timeZone``: days and hours are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# timestamp_ntz origin; adding microseconds to it never consults a time zone.
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def nan_to_null(c: Column) -> Column:
    """NaN becomes null, so that NaN and missing values behave alike."""
    return F.nanvl(c, F.lit(None).cast("double"))


def epoch_seconds_to_micros(seconds: Column) -> Column:
    """Epoch seconds (double) to microseconds, rounded to the nearest one.

    NaN and null give null; so does a value outside the long range.
    """
    scaled = F.rint(nan_to_null(seconds.cast("double")) * F.lit(float(MICROS_PER_SECOND)))
    return scaled.try_cast("long")


def instant_to_micros(instant: Column) -> Column:
    """A UTC instant (``timestamp``) to microseconds since the epoch."""
    return F.unix_micros(instant)


def micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since the epoch to a zone-free ``timestamp_ntz`` (UTC)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def date_of(micros: Column) -> Column:
    """UTC calendar date of an instant in microseconds."""
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))).cast("long")
    return F.date_from_unix_date((days / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_of(micros: Column) -> Column:
    """UTC hour of day (0 to 23) of an instant in microseconds."""
    within_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return ((within_day - F.pmod(within_day, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")
