"""Work on cells: groups of rows of bounded size, named by a column ``cell``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def by_cell(df: DataFrame) -> DataFrame:
    """Bring each cell's rows together, one cell after another."""
    return df.repartition("cell").sortWithinPartitions("cell")


def rows_of_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each cell, from batches sorted by cell."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        cell = np.asarray(batch.column("cell"))
        cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if kept and (a == b or kept[0].column("cell")[0].as_py() != cell[a]):
                yield pa.Table.from_batches(kept)
                kept = []
            if a < b:
                kept.append(batch.slice(a, b - a))
    if kept:
        yield pa.Table.from_batches(kept)
