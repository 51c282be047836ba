"""sensorkit: per-participant features from raw phone-sensor exports, on Spark.

The package turns battery and step-count readings exported by a remote
monitoring study into daily and hourly features per participant:

* ``phone_battery_charging_duration`` - time a phone spent charging per UTC day,
* ``step_count_per_day`` - steps per UTC day,
* ``step_count_per_hour`` - steps per UTC day and hour.

Everything is a lazy Spark DataFrame transformation; rows stay on the
executors from scan to sink.  Layout:

``functions``  column expressions (time parsing, text parsing)
``sources``    readers for the export tables and CSV files, and result sinks
``operators``  reusable DataFrame operators (dedup, gaps, ordering, sums)
``plans``      the features, feature groups and the run that writes them
``streaming``  continuously updated and incremental versions of the features
"""

__version__ = "0.1.0"
