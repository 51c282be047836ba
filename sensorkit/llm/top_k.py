"""Exact search for the vectors with the highest inner products, by the threshold algorithm.

Each block of candidates keeps a list per dimension, sorted by that component.
For all queries of a block at once, the lists are read from both ends to the
same depth, and vectors seen for the first time are scored in full.  No unseen
vector can score more than one made of the components last read; a query stops
when that bound is below its kth score.

Queries and candidates are cut into blocks, and each pair of blocks is a
task's work.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.cells import by_cell, rows_of_cells
from sensorkit.llm.storage import settle

CANDIDATES = 8192
QUERIES = 4096
AT_ONCE = 256
FIRST_DEPTH = 32
LARGEST = 10**38 - 1


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros.  Numbers are exact in every product."""
    column = column.combine_chunks()
    sizes, values = np.asarray(column.value_lengths()), column.flatten().to_numpy()
    out = np.zeros((len(column), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _exact(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest number type that holds all inner products exactly."""
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * max(1, queries.shape[1])
    return np.float64 if most < 2**53 else np.int64 if most < 2**62 else object


def _decimals(scores: np.ndarray) -> pa.Array:
    """Whole numbers as decimals; those of more than 38 digits become the nearest."""
    if scores.dtype == object:
        return pa.array([Decimal(max(-LARGEST, min(LARGEST, int(s)))) for s in scores], pa.decimal128(38, 0))
    return pa.array(scores.astype(np.int64)).cast(pa.decimal128(38, 0))


def threshold_search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the queries, ids and scores of each query's ``k`` best vectors, ties by smaller id, without itself."""
    kind = _exact(queries, vectors)
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    n, open_, depth = len(vectors), np.arange(len(queries)), FIRST_DEPTH
    lists = np.argsort(vectors, axis=0, kind="stable")
    ends = np.take_along_axis(vectors, lists, axis=0)
    seen = np.zeros(n, bool)
    rows, found, scores = np.zeros(0, np.int64), np.zeros(0, ids.dtype), np.zeros(0, kind)
    done = []
    while len(open_):
        depth = min(depth, n)
        fresh = np.zeros(n, bool)
        fresh[lists[:depth]] = fresh[lists[n - depth :]] = True
        if not vectors.shape[1] or depth == n:
            fresh[:] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        product = queries[open_] @ vectors[fresh].T
        if len(fresh) > k + 1:  # one more than k, as the query may find itself
            near = product >= np.partition(product, -k - 1, axis=1)[:, -k - 1 : -k]
        else:
            near = np.ones(product.shape, bool)
        q, v = np.nonzero(near)
        other = ids[fresh[v]] != query_ids[open_[q]]
        rows, found, scores = np.r_[rows, open_[q[other]]], np.r_[found, ids[fresh[v[other]]]], np.r_[scores, product[q, v][other]]
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        rows, found, scores = rows[rank < k], found[rank < k], scores[rank < k]
        if seen.all():
            break
        q = queries[open_]
        bound = np.maximum(q, 0) @ ends[n - depth] + np.minimum(q, 0) @ ends[depth - 1]
        last = np.searchsorted(rows, open_, "right") - 1
        full = last - np.searchsorted(rows, open_) == k - 1
        stop = full & (scores[np.maximum(last, 0)] > bound)
        ended = np.isin(rows, open_[stop])
        done.append((rows[ended], found[ended], scores[ended]))
        rows, found, scores, open_ = rows[~ended], found[~ended], scores[~ended], open_[~stop]
        depth *= 2
    done.append((rows, found, scores))
    return tuple(np.concatenate(parts) for parts in zip(*done))


def top_inner_products(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "vector", k: int = 5) -> DataFrame:
    """Return (``query_id``, ``rank``, id, ``score``) with the ``k`` highest integer inner products of each query.

    ``vectors`` has integer ids and arrays of whole numbers; ``is_query`` marks the
    rows to search for among all others.  Ties go to the smaller id.  Rows with a
    null id or vector, or a null component, take no part; shorter vectors end in zeros.
    Rows repeated with their id are one.  Scores beyond 64 bits rank by their true value, up to 38
    digits, and are returned as the nearest number of 64 bits.  With fewer than ``k`` others, all are returned.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = settle(rows.where("id is not null and vector is not null and not exists(vector, x -> x is null)").dropDuplicates(["id"]))
    count = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("q")).first()
    blocks, asks = -(-count.n // CANDIDATES) or 1, -(-count.q // QUERIES) or 1
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    given = rows.select("id", "vector", F.lit(False).alias("asks"), part(blocks).alias("block"), every(asks).alias("ask"))
    asked = rows.where("asks").select("id", "vector", "asks", every(blocks).alias("block"), part(asks).alias("ask"))
    cells = given.unionByName(asked).withColumn("cell", F.col("block") * asks + F.col("ask"))

    def search(batches):
        for cell in rows_of_cells(batches):
            asks_ = np.asarray(cell.column("asks"))
            ids, matrix = np.asarray(cell.column("id")), _matrix(cell.column("vector"))
            queries, names = matrix[asks_], ids[asks_]
            for a in range(0, len(queries), AT_ONCE):
                if not asks_.all():
                    q, found, scores = threshold_search(queries[a : a + AT_ONCE], names[a : a + AT_ONCE], matrix[~asks_], ids[~asks_], k)
                    yield pa.RecordBatch.from_arrays([pa.array(names[a + q]), pa.array(found), _decimals(scores)], ["query_id", "id", "score"])

    best = by_cell(cells.select("cell", "id", "vector", "asks")).mapInArrow(search, "query_id long, id long, score decimal(38,0)")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    score = F.least(F.greatest("score", F.lit(str(-(2**63))).cast("decimal(38,0)")), F.lit(str(2**63 - 1)).cast("decimal(38,0)")).cast("long")
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), score.alias("score"))
