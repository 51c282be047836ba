"""Readings stored so that per-user work on them needs no shuffle.

``save_by_user_and_time`` spreads readings over a table's buckets by user and stretch of
time, the partitioning that dedup, gaps and positions work in.  Features
that read the table, by ``spark.table``, start there: only small tables with a
row per user and stretch still move.  The table's layout is kept in Spark's catalog,
so sessions that share a metastore share the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorkit.operators.dedup import drop_unkeyed
from sensorkit.operators.gaps import BUCKET, DEFAULT_BUCKET_US, time_bucket


def save_by_user_and_time(readings: DataFrame, table: str, buckets: int, bucket_us: int = DEFAULT_BUCKET_US, path: str | None = None) -> None:
    """Add typed readings to a bucketed catalog table, which is created if missing.

    Readings without a user or time are left out, as no feature uses them.  All
    calls for a table give the same ``buckets`` and ``bucket_us``: choose ``buckets`` so that one
    bucket's readings fit a task.  ``path`` places a new table outside the warehouse.
    """
    keyed = drop_unkeyed(readings).withColumn(BUCKET, time_bucket(bucket_us=bucket_us)).repartition(buckets, "user_id", BUCKET)
    writer = keyed.write.mode("append").bucketBy(buckets, "user_id", BUCKET).sortBy("user_id", BUCKET, "ts_us")
    (writer.option("path", path) if path else writer).saveAsTable(table)
