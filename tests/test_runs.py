import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from sensorkit.plans import jobs, steps
from sensorkit.plans.examples import DailyStepsByParticipant, custom_feature_run
from tests import golden
from tests.tables import write_source


@pytest.fixture
def source(workdir):
    os.makedirs(f"{workdir}/src")
    return write_source(f"{workdir}/src", golden.BATTERY, golden.STEPS, golden.LEGACY)


def _rows(df):
    return {r.result: r.rows for r in df.collect()}


def test_unknown_name_writes_nothing(spark, source, workdir):
    with pytest.raises(ValueError):
        jobs.named_feature_run(spark, source, feature_names=["Nope"], target=f"{workdir}/none")
    assert not os.path.exists(f"{workdir}/none")


def test_compressed_run(spark, source, workdir):
    target = f"{workdir}/gz"
    got = _rows(jobs.compressed_feature_run(spark, source, target=target))
    files = [f for f in glob.glob(f"{target}/*/part-*")]
    assert files and all(f.endswith(".csv.gz") for f in files)
    lines = 0
    for f in glob.glob(f"{target}/step_count_per_day/part-*"):
        with gzip.open(f, "rt") as fh:
            content = fh.read().splitlines()
        assert content[0] == "user_id,date,steps"
        lines += len(content) - 1
    assert lines == got["step_count_per_day"] == 7


def _failing(df):
    """Rows that arrive until one of them stops the run."""
    last = F.when(F.col("steps") == 2999, F.raise_error(F.lit("stopped"))).otherwise(F.col("steps"))
    return df.withColumn("steps", last.cast("long"))


def test_custom_feature_runs_through_same_path(spark, source, workdir):
    got = _rows(custom_feature_run(spark, source, target=f"{workdir}/custom"))
    assert got == {"daily_steps_by_participant": 7}


def test_custom_feature_takes_a_participants_month_at_once(spark, monkeypatch):
    rows = [("u1", day * 86_400_000_000, steps) for day in range(31) for steps in (2**60 + 1, None)]
    readings = spark.createDataFrame(rows, "user_id string, ts_us long, steps long")
    feature = DailyStepsByParticipant()
    data = feature.preprocess({"android_phone_step_count": readings})
    days = feature.calculate(data).collect()
    assert len(days) == 31 and {r.steps for r in days} == {2**60 + 1}
    monkeypatch.setattr(steps, "daily_steps_body", lambda month: month[["user_id"]].assign(date=None, steps=len(month))[:1])
    assert [r.steps for r in feature.calculate(data).collect()] == [62]
