"""Gzip CSV exports stored once as typed Parquet tables.

Unpacking and parsing exports is the dearest part of reading them, so runs that
come back to the same exports read these tables instead.  A store holds, for
each variable,

``<variable>/kind=reading``   typed readings with their file and a number that grows along it;
``<variable>/kind=damaged``   records with fewer or more fields than their
                              file's header: raw text, file and number.

``ingest_exports`` stores the files that are not in the store yet, each
unpacked once, and enters them in ``files`` at the end.  So it can be repeated
at any time, also after a stop, without storing a record twice.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.sources import file_log, fs
from sensorkit.sources.csv_exports import DAMAGED_COL, battery_export_rows, step_export_rows
from sensorkit.sources.positions import FILE_COL, POS_COL, attach_seq
from sensorkit.sources.schemas import BATTERY_COLUMNS, BATTERY_READINGS, BATTERY_VARIABLE, STEP_COLUMNS, STEP_READINGS, STEP_VARIABLE
from sensorkit.sources.tables import typed_battery

_READINGS = {BATTERY_VARIABLE: BATTERY_READINGS, STEP_VARIABLE: STEP_READINGS}
_DAMAGED = "text string, file string, row bigint, run string"


def _with_origin(rows: DataFrame) -> DataFrame:
    """Put a record's file, place and damaged text where typed readings have their position."""
    return rows.withColumn("seq", F.struct(F.col(FILE_COL).alias("file"), F.col(POS_COL).alias("row"), F.col(DAMAGED_COL).alias("text")))


def _records(spark: SparkSession, variable: str, files: list[str]) -> DataFrame:
    if variable == BATTERY_VARIABLE:
        typed = typed_battery(_with_origin(battery_export_rows(spark, files, keep_damaged=True)))
    else:
        layouts = step_export_rows(spark, files, keep_damaged=True)
        typed = reduce(DataFrame.unionByName, [typing(_with_origin(rows)) for typing, rows, _ in layouts])
    kind = F.when(F.col("seq.text").isNull(), "reading").otherwise("damaged")
    return typed.select("*", "seq.*", kind.alias("kind")).drop("seq")


def ingest_exports(spark: SparkSession, source: str, target: str) -> int:
    """Store the new export files under ``<source>/<variable>``; returns their number."""
    log_path = f"{target}/files"
    fresh = file_log.new_exports(spark, source, list(_READINGS), log_path)
    run = uuid.uuid4().hex
    for variable, files in fresh.items():
        records = _records(spark, variable, files).withColumn("run", F.lit(run))
        records.write.mode("append").partitionBy("kind", "run").parquet(f"{target}/{variable}")
    if fresh:
        file_log.log(spark, log_path, run, fresh)
    return sum(map(len, fresh.values()))


def _stored(spark: SparkSession, target: str, variable: str, kind: str, schema: str) -> tuple[DataFrame, list[str]]:
    """A stored table's rows from finished runs, and the variable's files."""
    entries = file_log.logged(spark, f"{target}/files").where(F.col("variable") == variable)
    if entries.isEmpty():
        raise FileNotFoundError(f"no stored exports of {variable} under {target}")
    path = f"{target}/{variable}/kind={kind}"
    found = spark.read.schema(schema).parquet(path) if fs.exists(spark, path) else spark.createDataFrame([], schema)
    return found.join(entries.select("run").distinct(), "run", "left_semi"), [e.file for e in entries.select("file").collect()]


def read_stored_variable(spark: SparkSession, target: str, variable: str) -> DataFrame:
    """Typed readings of a variable from a store; a reader for feature runs.

    ``seq`` follows the exports' path order over all runs, so the first copy of
    a reading is the same whichever run stored it.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _READINGS[variable].fields if f.name != "seq")
    rows, files = _stored(spark, target, variable, "reading", f"{columns}, ts_us bigint, file string, row bigint, run string")
    placed = attach_seq(spark, rows.withColumnsRenamed({"file": FILE_COL, "row": POS_COL}), files)
    return placed.select(*(BATTERY_COLUMNS if variable == BATTERY_VARIABLE else STEP_COLUMNS), "ts_us")


def read_damaged_records(spark: SparkSession, target: str, variable: str) -> DataFrame:
    """Damaged records of a variable: ``text``, ``file`` and ``row``."""
    return _stored(spark, target, variable, "damaged", _DAMAGED)[0].drop("run")


def stored_records(spark: SparkSession, target: str) -> DataFrame:
    """All records of a store, damaged ones without values, to check that none is missing.

    Columns: variable (``battery`` or ``steps``), damaged, user_id, ts, battery_level, status, steps.
    """
    values = {"user_id": "string", "ts": "timestamp_ntz", "battery_level": "double", "status": "string", "steps": "bigint"}
    parts = []
    for variable, name in ((BATTERY_VARIABLE, "battery"), (STEP_VARIABLE, "steps")):
        for damaged, rows in ((False, read_stored_variable(spark, target, variable)), (True, read_damaged_records(spark, target, variable))):
            columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in values.items()]
            parts.append(rows.select(F.lit(name).alias("variable"), F.lit(damaged).alias("damaged"), *columns))
    return reduce(DataFrame.union, parts)
