import pandas as pd
import pytest

from sensorkit.operators import DEFAULT_BUCKET_US
from sensorkit.operators.per_user import apply_per_user_in_batches
from sensorkit.plans import battery, quality, steps
from sensorkit.sources.layout import read_variable
from tests import golden
from tests.tables import write_source


@pytest.fixture
def source(workdir):
    return write_source(workdir, golden.BATTERY, golden.STEPS, golden.LEGACY)


def _battery(spark, source):
    return read_variable(spark, source, "android_phone_battery_level")


def _steps(spark, source):
    return read_variable(spark, source, "android_phone_step_count")


@pytest.mark.parametrize("bucket_us", [1_000_000, 600_000_000, DEFAULT_BUCKET_US, 7 * 86_400_000_000])
def test_charging_per_day(spark, source, bucket_us):
    rows = battery.phone_battery_charging_duration(_battery(spark, source), bucket_us).collect()
    got = {(r.user_id, str(r.date)): r.duration_us for r in rows}
    assert got == golden.CHARGING_PER_DAY
    for r in rows:
        assert r.status == "CHARGING"
        assert r.duration_minutes == pytest.approx(r.duration_us / 60_000_000)


def test_status_duration_keeps_variants(spark, source):
    rows = battery.status_duration_per_day(battery.battery_gaps(_battery(spark, source))).collect()
    statuses = {(r.user_id, r.status) for r in rows}
    assert ("u8", "charging") in statuses
    assert ("u9", "CHARGING ") in statuses
    assert all(r.status is not None for r in rows)
    charging = {(r.user_id, str(r.date)): r.duration_us for r in rows if r.status == "CHARGING"}
    assert charging == golden.CHARGING_PER_DAY


def test_dedup_first_copy_wins(spark, source):
    rows = battery.dedup_battery(_battery(spark, source)).collect()
    u4 = sorted((r.ts.isoformat(), r.battery_level, r.status) for r in rows if r.user_id == "u4")
    assert u4 == [("2024-01-01T09:00:00", 0.3, "DISCHARGING"), ("2024-01-01T09:10:00", 0.29, "DISCHARGING")]
    u10 = [r for r in rows if r.user_id == "u10"]
    assert len(u10) == 2 and {r.status for r in u10} == {"CHARGING", "FULL"}
    assert not any(r.user_id is None for r in rows)


def test_gaps_and_positions(spark, source):
    b = _battery(spark, source)
    nxt = {(r.user_id, r.ts.isoformat(), r.battery_level): r.gap_us for r in battery.battery_gaps(b, 1_000_000).collect()}
    prv = {(r.user_id, r.ts.isoformat(), r.battery_level): r.gap_us for r in battery.battery_gaps_to_previous(b, 1_000_000).collect()}
    assert nxt[("u5", "2024-01-01T09:00:00", 0.31)] == 0
    assert nxt[("u5", "2024-01-01T09:00:00", 0.3)] == 300_000_000
    assert nxt[("u3", "2024-01-01T08:00:00", 0.7)] is None
    assert prv[("u5", "2024-01-01T09:00:00", 0.3)] == 0
    assert prv[("u5", "2024-01-01T09:00:00", 0.31)] is None
    pos = battery.ordered_battery(b, 1_000_000).collect()
    u1 = sorted((r.position, r.ts.isoformat()) for r in pos if r.user_id == "u1")
    assert [p for p, _ in u1] == [1, 2, 3, 4]
    assert [t for _, t in u1] == sorted(t for _, t in u1)


def test_charging_per_hour_sums_to_day(spark, source):
    gaps = battery.battery_gaps(_battery(spark, source))
    hours = battery.charging_duration_per_hour(gaps).collect()
    per_day = {}
    for r in hours:
        per_day[(r.user_id, str(r.date))] = per_day.get((r.user_id, str(r.date)), 0) + r.duration_us
    assert per_day == golden.CHARGING_PER_DAY


def test_steps_per_day_and_hour(spark, source):
    s = _steps(spark, source)
    day = {(r.user_id, str(r.date)): r.steps for r in steps.step_count_per_day(s).collect()}
    hour = {(r.user_id, str(r.date), r.hour): r.steps for r in steps.step_count_per_hour(s).collect()}
    assert day == golden.STEPS_PER_DAY
    assert hour == golden.STEPS_PER_HOUR


def test_per_user_function_matches(spark, source):
    s = _steps(spark, source)
    got = {(r.user_id, str(r.date)): r.steps for r in steps.step_count_per_day_per_user_function(s).collect()}
    assert got == golden.STEPS_PER_DAY


def test_a_long_history_comes_in_batches_and_in_order(spark):
    def body(history):
        sizes, last = [], -1
        for rows in history:
            assert rows["t"].is_monotonic_increasing and rows["t"].iloc[0] > last
            sizes.append(len(rows))
            last = rows["t"].iloc[-1]
        yield pd.DataFrame({"user_id": [rows["user_id"].iloc[0]], "rows": [sum(sizes)], "largest": [max(sizes)]})

    rows = spark.range(5000, numPartitions=7).selectExpr("if(id % 5 = 0, 'b', if(id = 1, null, 'a')) as user_id", "4999 - id as t")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 100)
    try:
        found = apply_per_user_in_batches(rows, body, "user_id string, rows long, largest long", ["t"]).collect()
    finally:
        spark.conf.set(setting, before)
    assert {tuple(r) for r in found} == {("a", 3999, 100), ("b", 1000, 100)}


def test_daily_steps_over_batches():
    days = ["2024-01-01", "2024-01-01", "2024-01-02", "2024-01-04", "2024-01-04"]
    history = pd.DataFrame({"user_id": "u", "ts": pd.to_datetime(days), "steps": [1.0, None, None, 5, 6]})
    for size in range(1, 6):
        found = pd.concat(steps.daily_steps_in_batches(history[k : k + size] for k in range(0, 5, size)))
        assert [*zip(map(str, found["date"]), found["steps"])] == [("2024-01-01", 1), ("2024-01-02", 0), ("2024-01-04", 11)]


def test_step_scan_parsing(spark, source):
    rows = [r for r in _steps(spark, source).collect() if r.layout == "legacy"]
    parsed = {r.user_id + ":" + str(r.seq): r.steps for r in rows}
    assert parsed == {"u2:0": 10, "u2:1": 7, "u4:2": None, "u4:3": None, "u4:4": None, "u4:5": 8, "u6:6": 2}


def test_drop_summary(spark, source):
    rows = {(r.variable, r.reason): r.rows for r in quality.reading_drop_summary(_battery(spark, source), _steps(spark, source)).collect()}
    assert rows == {
        ("battery", "null_user"): 2,
        ("battery", "null_time"): 2,
        ("battery", "duplicate"): 3,
        ("steps", "null_user"): 1,
        ("steps", "null_time"): 2,
        ("steps", "duplicate"): 2,
    }
