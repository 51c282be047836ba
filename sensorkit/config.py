"""Session-level helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Jobs that cut lineage (``DataFrame.checkpoint``) or keep durable state put
    their files here.  It is ``spark.checkpoint.dir``, which must name storage
    that every executor can reach (HDFS, an object store, a shared mount), so
    that a lost executor loses no checkpointed data.  A session without that
    setting uses a folder inside its SQL warehouse, which Spark already
    requires to be shared.
    """
    sc = spark.sparkContext
    value = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")
