"""Small export tables built by the tests, written as Parquet like the real exports."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

BATTERY_TYPES = pa.schema(
    [
        ("project_id", pa.string()),
        ("user_id", pa.string()),
        ("source_id", pa.string()),
        ("reading_time", pa.float64()),
        ("time_received", pa.float64()),
        ("battery_level", pa.float64()),
        ("is_plugged", pa.bool_()),
        ("status", pa.string()),
    ]
)
STEP_TYPES = pa.schema(
    [
        ("project_id", pa.string()),
        ("user_id", pa.string()),
        ("source_id", pa.string()),
        ("reading_time", pa.float64()),
        ("time_received", pa.float64()),
        ("steps", pa.int64()),
    ]
)
LEGACY_TYPES = pa.schema(
    [
        ("user_id", pa.string()),
        ("reading_time", pa.timestamp("us", tz="UTC")),
        ("steps", pa.string()),
        ("project_id", pa.string()),
    ]
)


def write_battery(path: str, rows: list[tuple]) -> str:
    """rows: (user_id, reading_time, battery_level, status)."""
    cols = {
        "project_id": ["p"] * len(rows),
        "user_id": [r[0] for r in rows],
        "source_id": ["s"] * len(rows),
        "reading_time": [r[1] for r in rows],
        "time_received": [r[1] if r[1] is not None else 0.0 for r in rows],
        "battery_level": [r[2] for r in rows],
        "is_plugged": [None] * len(rows),
        "status": [r[3] for r in rows],
    }
    pq.write_table(pa.table(cols, schema=BATTERY_TYPES), path)
    return path


def write_steps(path: str, rows: list[tuple]) -> str:
    """rows: (user_id, reading_time, steps)."""
    cols = {
        "project_id": ["p"] * len(rows),
        "user_id": [r[0] for r in rows],
        "source_id": ["s"] * len(rows),
        "reading_time": [r[1] for r in rows],
        "time_received": [0.0] * len(rows),
        "steps": [r[2] for r in rows],
    }
    pq.write_table(pa.table(cols, schema=STEP_TYPES), path)
    return path


def write_legacy(path: str, rows: list[tuple]) -> str:
    """rows: (user_id, epoch seconds or None, steps text)."""
    def instant(x):
        if x is None:
            return None
        return dt.datetime.fromtimestamp(x, tz=dt.timezone.utc)

    cols = {
        "user_id": [r[0] for r in rows],
        "reading_time": [instant(r[1]) for r in rows],
        "steps": [r[2] for r in rows],
        "project_id": ["p"] * len(rows),
    }
    pq.write_table(pa.table(cols, schema=LEGACY_TYPES), path)
    return path


def write_source(folder: str, battery: list[tuple], steps: list[tuple], legacy: list[tuple]) -> str:
    """A source folder holding the three export tables."""
    write_battery(f"{folder}/android_phone_battery_level.parquet", battery)
    write_steps(f"{folder}/android_phone_step_count.parquet", steps)
    write_legacy(f"{folder}/android_phone_step_count_legacy.parquet", legacy)
    return folder
