"""Input position (``seq``) of every row read from a set of files.

Several rules depend on input order: the first copy of a battery reading
wins, and readings at the same instant are ordered as they were received.
Spark keeps no row order, so the readers attach an explicit position::

    seq = file_ordinal << 36 | position_within_file

``file_ordinal`` is the rank of the file among all files of the read, in
path order; ``position_within_file`` is the row index for Parquet and the
record index within the reading task for gzip CSV, whose files are never
split.  ``seq`` is therefore strictly increasing in input order, which is all
the rules need; its values carry no other meaning.

The file ranks come from the file listing the driver already holds.  When a
read has one file the rank is a literal; otherwise a small
``(file_path, file_ordinal)`` table is joined on ``_metadata.file_path``.  It
is broadcast only when its size, known from the listing, is under
``BROADCAST_LIMIT_BYTES``; beyond that the join is left to the planner.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_BITS = 36
_PARTITION_RECORD_MASK = (1 << 33) - 1
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

FILE_COL = "_file"
POS_COL = "_pos"


def normalize_uri(uri: str) -> str:
    """File URIs as ``_metadata.file_path`` spells them (``file:/x``, not ``file:///x``)."""
    return re.sub(r"^file:/+", "file:/", uri)


def sorted_files(files: Sequence[str]) -> list[str]:
    """Files in path order, deduplicated."""
    return sorted({normalize_uri(f) for f in files})


def parquet_position_columns() -> list[Column]:
    """File path and row index of a Parquet row; select them on the scan itself."""
    return [
        F.col("_metadata.file_path").alias(FILE_COL),
        F.col("_metadata.row_index").alias(POS_COL),
    ]


def unsplit_file_position_columns() -> list[Column]:
    """File path and an increasing position for files that one task reads whole.

    The low bits of ``monotonically_increasing_id`` count records within the
    task; a gzip file is read by a single task, front to back, so the count
    grows along the file.
    """
    return [
        F.col("_metadata.file_path").alias(FILE_COL),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_PARTITION_RECORD_MASK)).alias(POS_COL),
    ]


def attach_seq(spark: SparkSession, df: DataFrame, files: Sequence[str]) -> DataFrame:
    """Replace the ``_file``/``_pos`` columns of ``df`` by ``seq``.

    ``files`` is the full list of files the scan reads; their rank in path
    order is the high part of ``seq``.
    """
    ordered = sorted_files(files)
    if len(ordered) <= 1:
        return df.withColumn("seq", F.col(POS_COL).cast("long")).drop(FILE_COL, POS_COL)
    lookup = spark.createDataFrame(
        [(path, i) for i, path in enumerate(ordered)], f"{FILE_COL} string, _file_ordinal long"
    )
    approx_bytes = sum(len(p) + 32 for p in ordered)
    if approx_bytes <= BROADCAST_LIMIT_BYTES:
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, on=FILE_COL, how="left")
    seq = F.shiftleft(F.col("_file_ordinal"), ROW_BITS).bitwiseOR(F.col(POS_COL).cast("long"))
    return joined.withColumn("seq", seq).drop(FILE_COL, POS_COL, "_file_ordinal")
