import os

import pytest

from sensorkit.plans import steps
from sensorkit.sources import fs
from sensorkit.sources.layout import read_variable
from sensorkit.streaming.incremental import merge_step_delivery, read_daily_steps
from tests import golden
from tests.tables import write_legacy, write_source, write_steps


def _as_set(df):
    return {tuple(r) for r in df.collect()}


def test_incremental_upsert_any_order_and_rerun(spark, workdir):
    src = write_source(f"{workdir}", golden.BATTERY, golden.STEPS, golden.LEGACY)
    expected = _as_set(steps.step_count_per_day(read_variable(spark, src, "android_phone_step_count")))
    a = write_steps(f"{workdir}/a.parquet", golden.STEPS[:5])
    b = write_steps(f"{workdir}/b.parquet", golden.STEPS[5:])
    c = write_legacy(f"{workdir}/c.parquet", golden.LEGACY)
    state = f"{workdir}/state"
    merge_step_delivery(spark, state, [b], [c])
    merge_step_delivery(spark, state, [a], [])
    before = _as_set(read_daily_steps(spark, state))
    assert merge_step_delivery(spark, state, [a], [c]) == 0
    assert _as_set(read_daily_steps(spark, state)) == before == expected


def test_a_late_reading_reads_no_stored_readings(spark, workdir):
    a = write_steps(f"{workdir}/a.parquet", golden.STEPS)
    merge_step_delivery(spark, f"{workdir}/state", [a])
    arrived = f"{workdir}/state/_arrived_day"
    for name in os.listdir(arrived):  # what was handed over before is never read again
        os.truncate(f"{arrived}/{name}", 0)
    assert merge_step_delivery(spark, f"{workdir}/state", [a]) == 0
