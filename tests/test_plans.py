"""The plans stay in the JVM, prune columns and shuffle the readings once."""

import re
import uuid

import pytest

from sensorkit.plans import battery, steps
from sensorkit.sources.bucketed import save_by_user_and_time
from sensorkit.sources.layout import read_variable


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_charging_plan(spark, data_root):
    b = read_variable(spark, f"{data_root}/sf0.001", "android_phone_battery_level")
    plan = _plan(battery.phone_battery_charging_duration(b))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "source_id" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_step_plans(spark, data_root):
    s = read_variable(spark, f"{data_root}/sf0.001", "android_phone_step_count")
    for df in (steps.step_count_per_day(s), steps.step_count_per_hour(s)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "Window" not in plan
        assert "partial_sum" in plan
        # Copies are combined before the shuffle, which spreads a busy user by the whole key.
        assert any("hashpartitioning(user_id" in line and "ts_us" in line for line in plan.splitlines())


def _shuffled_columns(df):
    """Columns of the rows that each shuffle of an executed plan moves."""
    df.collect()
    found, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            todo.append(node.executedPlan())
            continue
        if "QueryStage" in node.nodeName():
            todo.append(node.plan())
            continue
        if node.nodeName() == "Exchange":
            found.append(re.sub(r"#\d+L?", "", node.output().mkString(",")).split(","))
        todo += [node.children().apply(k) for k in range(node.children().size())]
    return found


@pytest.mark.parametrize("query", [battery.battery_gaps, battery.battery_gaps_to_previous, battery.ordered_battery, battery.phone_battery_charging_duration])
def test_stored_readings_are_not_shuffled(spark, data_root, workdir, query):
    readings = read_variable(spark, f"{data_root}/sf0.001", "android_phone_battery_level")
    table = f"battery_{uuid.uuid4().hex}"
    for part in (readings.where("seq % 2 = 0"), readings.where("seq % 2 = 1")):
        save_by_user_and_time(part, table, 3, path=f"{workdir}/{table}")
    stored, plain = query(spark.table(table)), query(readings)
    moved = _shuffled_columns(stored)
    assert not [columns for columns in moved if {"ts_us", "ts", "status", "battery_level"} & {*columns}], moved
    assert any("battery_level" in columns for columns in _shuffled_columns(plain))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, plain.collect()))
