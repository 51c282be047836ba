"""Intermediate results on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.config import checkpoint_dir

BROADCAST_ROWS = 1_000_000


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder.

    Later readers start from those files, also after executors were lost.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def if_small(df: DataFrame) -> DataFrame:
    """Settle ``df``, whose rows are a few numbers each, and have it broadcast if it has up to ``BROADCAST_ROWS`` rows.

    More rows are joined by a shuffle.
    """
    df = settle(df)
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def without(docs: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is not in ``ids`` (one column, ``id``, whole numbers)."""
    ids = if_small(ids)
    return docs.join(ids, docs[id_col] == ids["id"], "left_anti")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path, not yet in use, inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
