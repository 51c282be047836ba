"""The corpus operators applied to the corpus tables of a folder.

Every job takes a session and the folder with the tables ``documents``,
``labels``, ``benchmark``, ``pages``, ``embeddings`` and ``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorkit.llm.archives import read_archives, write_archives
from sensorkit.llm.boilerplate import remove_boilerplate
from sensorkit.llm.chat import chat_windows, read_windows
from sensorkit.llm.decontamination import find_benchmark_passages
from sensorkit.llm.mixing import mix_sources
from sensorkit.llm.near_duplicates import near_duplicates
from sensorkit.llm.packing import pack_documents
from sensorkit.llm.personal_data import BASE_KINDS, find_personal_data
from sensorkit.llm.quality import document_statistics, fit_quality, score_quality
from sensorkit.llm.repetition import find_repetition
from sensorkit.llm.spelling import count_words, spelling_variants
from sensorkit.llm.storage import new_folder, settle
from sensorkit.llm.top_k import top_inner_products
from sensorkit.llm.toxicity import learn_lexicon, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words repeat ten-word passages of the benchmark, and whose."""
    found = find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its class of near duplicates and the number of documents it is linked to."""
    return near_duplicates(table(spark, folder, "documents"))


def _fold(parts: int) -> Column:
    """A document's part, from a checksum of its id, so that reruns hold out the same documents."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _decided(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    stats = settle(document_statistics(table(spark, folder, "documents")))
    held_out = _fold(3) == 1
    model = fit_quality(stats, table(spark, folder, "labels").where(~held_out))
    return _decided(score_quality(stats, model).withColumnRenamed("id", "doc_id"), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    held_out = _fold(5) == 0
    lexicon = learn_lexicon(docs, table(spark, folder, "labels").where(~held_out))
    return _decided(score_toxicity(docs, lexicon), held_out)


def packed_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of token ids; the environment names the folder of vocabularies."""
    return pack_documents(table(spark, folder, "documents"), default_vocabulary())


def default_vocabulary() -> str:
    """The rank file of 50,256 byte pairs in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in seekable bundles and list the records read back from them."""
    path = new_folder(spark, "page-archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, repeating, for the sources by name, the null source last."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), (number - 1) % 3 + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its words and how many the weighted mix of all sources takes of them, repeats counted."""
    docs = table(spark, folder, "documents")
    mix = mix_sources(docs, source_weights(docs))
    taken = mix.pieces.groupBy("id").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(taken, "id", "left").select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding with all others, in steps of 1/256."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.when(finite, F.transform(value, lambda x: F.floor(x * 256)))
    vectors = table(spark, folder, "embeddings").select("vec_id", vector.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return, per conversation, digests of what the formatted windows hold."""
    windows = read_windows(chat_windows(conversations))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    part = F.struct("window", lines.alias("turns"), F.array_join("targets", "").alias("targets"))
    whole = windows.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"), F.sum(F.size("turns")).alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    targets = F.array_join("parts.targets", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.turns", ""), 256).alias("turns_sha256"),
        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten sources or more share."""
    return remove_boilerplate(table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much personal data of the base kinds it has, and the places of all of it."""
    found = find_personal_data(table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """For each document, its number of runs, the longest one, and digests of all runs and of the text without repeats."""
    found = find_repetition(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n"))), "")
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest"), lines.alias("lines")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(F.lit(1000) * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"), F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Words of five letters or more that occur three times or more, with the frequent forms that they are one letter from."""
    counts = count_words(docs).where((F.length("word") >= 5) & (F.col("n") >= 3))
    return spelling_variants(counts).select("word", "form", "root", "n", "n_near", "form_n")
