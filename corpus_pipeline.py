"""From raw documents to packed token ids: the corpus pipeline.

``run`` applies the stages in order.  Each stage gets the documents that the one
before it kept, writes its result as Parquet to shared storage, and all but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorkit.llm.decontamination import find_benchmark_passages
from sensorkit.llm.jobs import default_vocabulary, source_weights, table
from sensorkit.llm.mixing import mix_sources
from sensorkit.llm.near_duplicates import near_duplicates
from sensorkit.llm.packing import pack_documents
from sensorkit.llm.quality import document_statistics, fit_quality, quality_of
from sensorkit.llm.storage import if_small, new_folder, settle, without


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = table(spark, sf_dir, "labels")
    labelled = docs.join(if_small(labels.select("doc_id").distinct()), "doc_id", "left_semi")
    model = fit_quality(settle(document_statistics(labelled)), labels)
    return docs.where(quality_of(F.col("text"), model) >= 0.5)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return without(docs, "doc_id", near_duplicates(docs).where("class_id != doc_id").select(F.col("doc_id").alias("id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row, or the whole, of a benchmark item."""
    found = find_benchmark_passages(docs, table(spark, sf_dir, "benchmark"))
    return without(docs, "doc_id", found.where(F.size("spans") > 0).select(F.col("doc_id").alias("id")))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources have their target weights, in the order of the mix's schedule.

    A document is taken as often as the mix takes its first word, each time at that
    place of the schedule; one without words is left out.  So every stretch of the
    result holds the sources near their weights.  Ids are unique; documents with a null
    id cannot be told apart and follow at the end as they are.
    """
    pieces = mix_sources(docs.where("doc_id is not null"), source_weights(docs)).pieces.where("first_word = 0")
    slots = if_small(pieces.select(F.col("id").alias("doc_id"), "slot"))
    taken = docs.join(slots, "doc_id").select(*docs.columns, "slot")
    nameless = docs.where("doc_id is null").withColumn("slot", F.lit(None).cast("long"))
    return taken.union(nameless).orderBy(F.asc_nulls_last("slot")).drop("slot")


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into matrices of token ids, in stretches of the given order."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate join", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token-id output", pack_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
