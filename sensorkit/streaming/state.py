"""Streaming queries that keep what they have seen in a RocksDB state store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_PARTITIONS = "spark.sql.shuffle.partitions"


def stateful_session(spark: SparkSession, count_rows: bool = True) -> SparkSession:
    """A session of the same application whose streams keep their state in RocksDB, on disk and in the checkpoint.

    The caller's own settings stay as they are.  Without ``count_rows`` the store doesn't report how many
    rows it holds, which saves a look-up for every row that is written.
    """
    session = spark.newSession()
    session.conf.set(_STORE, _ROCKS_DB)
    session.conf.set(_COUNT_ROWS, str(count_rows).lower())
    session.conf.set(_PARTITIONS, spark.conf.get(_PARTITIONS))
    return session


def start(stream: DataFrame, batch: Callable[[DataFrame, int], None], progress: str, every: str | None = None) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``batch``; progress and state live under ``progress``.

    Without ``every``, an interval, the query takes what has arrived and stops.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(batch).option("checkpointLocation", progress)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
