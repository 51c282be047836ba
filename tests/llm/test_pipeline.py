import os

from collections import Counter

import corpus_pipeline
from sensorkit.llm.jobs import table
from sensorkit.llm.storage import new_folder


def test_stages_keep_the_columns_and_handle_empty_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = empty = table(spark, folder, "documents")
    empty = empty.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{new_folder(spark, 'stage')}"
        stage(spark, docs, folder).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns and 0 < kept.select("doc_id").distinct().count() <= docs.count(), name
        assert stage(spark, empty, folder).count() == 0
        docs = kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0


def test_stages_take_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    good = table(spark, folder, "documents").where("length(text) > 500").limit(30)
    odd = spark.createDataFrame([(10**9 + k, t, None, None, None) for k, t in enumerate([None, "", "\n", "x", "x", "long word " * 50_000])], good.schema)
    nameless = good.limit(2).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    docs = good.union(odd).union(nameless).checkpoint()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()}, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {i for r in packed for i in r.doc_ids if i} == {r.doc_id for r in docs.collect() if r.doc_id}


def test_packed_rows_follow_the_mix(spark):
    """Every stretch of the packed rows holds the sources by their weights of 5, 2 and 1."""
    rows = [(i, "word " * 200, "en", "abc"[i % 3], 1000) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(5)
    path = new_folder(spark, "stage")
    corpus_pipeline.mix_by_source(spark, docs, "").write.parquet(path)
    packed = corpus_pipeline.pack_token_ids(spark, spark.read.parquet(path), "")
    order = [i for r in sorted(packed.collect(), key=lambda r: r.matrix_id) for i, at in zip(r.doc_ids, r.doc_offsets) if at == 0]
    whole = Counter("abc"[i % 3] for i in order)
    assert whole["a"] > whole["b"] > whole["c"] > 0
    for begin in range(0, len(order) - 500, 500):
        part = Counter("abc"[i % 3] for i in order[begin : begin + 500])
        assert all(abs(part[s] / 500 - whole[s] / len(order)) < 0.06 for s in "abc"), (begin, part)
