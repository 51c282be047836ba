"""A user-written feature, run through the same path as the built-in ones.

Shows the extension point: subclass ``Feature`` with a name, a description
and the variables it reads, write ``preprocess`` and ``calculate``, put it in
a ``FeatureGroup`` and hand the group to ``run_features``.  This one writes
its body in pandas for one participant and month at a time (``apply_per_user``).
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.operators.per_user import apply_per_user
from sensorkit.plans import steps
from sensorkit.plans.features import Feature, FeatureGroup, PhoneBatteryChargingDuration, StepCountPerDay
from sensorkit.plans.run import RunOutput, run_features
from sensorkit.sources.schemas import BATTERY_VARIABLE, STEP_VARIABLE


class DailyStepsByParticipant(Feature):
    """Daily steps, with the body written in pandas for one participant."""

    name = "DailyStepsByParticipant"
    description = "Steps per UTC day, computed per participant in pandas"
    required_input_data = (STEP_VARIABLE,)

    def preprocess(self, data) -> DataFrame:
        # A missing count adds nothing; as 0 it leaves the others whole numbers in pandas.
        readings = steps.step_readings_dedup(data[STEP_VARIABLE]).fillna(0, "steps")
        return readings.withColumn("month", F.year("ts") * 12 + F.month("ts"))

    def calculate(self, data: DataFrame) -> DataFrame:
        return apply_per_user(data, steps.daily_steps_body, steps.DAILY_STEPS_SCHEMA, within=["month"])


class ParticipantFeatureGroup(FeatureGroup):
    name = "ParticipantFeatureGroup"
    description = "Features written per participant"
    features = (DailyStepsByParticipant,)


def custom_feature_run(spark: SparkSession, source: str, target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Run the user-written feature group; one row per written result."""
    from sensorkit.plans.jobs import fresh_folder

    out = RunOutput(target=target or fresh_folder(spark, "run"), overwrite=overwrite)
    return run_features(spark, source, out, groups=[ParticipantFeatureGroup])


#: 2000-01-01 00:00:00 UTC; phones whose clock was reset report earlier times.
FIRST_VALID_US = 946_684_800_000_000


class ValidChargingDuration(PhoneBatteryChargingDuration):
    name = "ValidChargingDuration"
    description = "Daily charging time from repaired readings"


class ValidStepCount(StepCountPerDay):
    name = "ValidStepCount"
    description = "Daily steps from repaired readings"
    derives_from = ()


class RepairedReadingsGroup(FeatureGroup):
    """Daily features after a repair of faults that some phones are known for."""

    name = "RepairedReadingsGroup"
    description = "Daily features without readings of reset clocks, with status spelling repaired"
    features = (ValidChargingDuration, ValidStepCount)

    def preprocess(self, data):
        return RepairedReadings(data)


class RepairedReadings(Mapping):
    """Input variables, repaired when a feature asks for them."""

    def __init__(self, data: Mapping[str, DataFrame]):
        self.data = data

    def __getitem__(self, variable: str) -> DataFrame:
        readings = self.data[variable].where(F.col("ts_us") >= FIRST_VALID_US)
        if variable != BATTERY_VARIABLE:
            return readings
        upper = F.translate(F.trim("status"), ascii_lowercase, ascii_uppercase)
        return readings.withColumn("status", upper)

    def __iter__(self):
        return iter(self.data)

    def __len__(self) -> int:
        return len(self.data)


def group_preprocessing_run(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Run the repaired features beside both built-in groups; returns the rows of all daily results."""
    from sensorkit.plans import jobs

    target = target or jobs.fresh_folder(spark, "run")
    run_features(spark, source, RunOutput(target=target), groups=["DailyFeatureGroup", "HourlyFeatureGroup", RepairedReadingsGroup])
    return jobs.feature_results(spark, target).union(jobs.feature_results(spark, target, "valid_charging_duration", "valid_step_count"))
