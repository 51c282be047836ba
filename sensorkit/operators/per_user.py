"""Run user-written pandas code on one participant's whole history at a time.

Some feature bodies are easiest to write for a single participant's readings
as a pandas frame.  ``apply_per_user`` hands each user's rows to such a
function on the executors (``groupBy(user).applyInPandas``): Arrow moves
the rows, every call sees one user's complete, cleaned history, and no row
passes through the driver.  By its contract the function needs a user's
whole history in one call, so a user's rows must fit one task's memory;
callers should pass only the columns the body reads.

``apply_per_user_in_batches`` is for histories of any length: the function gets one
user's rows in order, a batch at a time, and keeps only what it needs of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

UserFunction = Callable[[pd.DataFrame], pd.DataFrame]
BatchFunction = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def apply_per_user(df: DataFrame, fn: UserFunction, schema: StructType | str, user: str = "user_id", within: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to each user's rows (a pandas frame) and union the outputs.

    Rows whose user is null are not passed to ``fn``.  A function that needs
    only a part of the history at a time, such as a month, names the columns that
    tell the parts apart in ``within``; then no task holds a whole history.  Each
    part costs some milliseconds, so a history shouldn't be cut into parts of few rows.
    """
    return df.where(F.col(user).isNotNull()).groupBy(user, *within).applyInPandas(fn, schema)


def apply_per_user_in_batches(df: DataFrame, fn: BatchFunction, schema: StructType | str, order: Sequence[str], user: str = "user_id") -> DataFrame:
    """Call ``fn`` once per user with that user's rows, in ``order``, as an iterator of pandas frames.

    ``fn`` yields frames with the columns of ``schema``.  A frame has up to
    ``spark.sql.execution.arrow.maxRecordsPerBatch`` rows.  Spark sorts the rows on disk where
    they don't fit in memory.  Rows whose user is null are not passed to ``fn``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema) if isinstance(schema, str) else schema)

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in fn(batch.to_pandas() for batch in batches):
            yield pa.RecordBatch.from_pandas(frame, arrow, preserve_index=False)

    # Grouping finds the rows sorted by user already and keeps their order.
    known = df.where(F.col(user).isNotNull()).repartition(user).sortWithinPartitions(user, *order)
    return known.groupBy(user).applyInArrow(call, schema)
