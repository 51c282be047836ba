"""Mix sources to target weights on a low-discrepancy schedule.

Every source's documents are shuffled into one stream of words and cut into
blocks of equal size.  The schedule's slots walk through the cumulative target
shares by the golden ratio, so every stretch of the schedule, short or long,
holds the sources in nearly their target proportions.  A source's slots are
ranked and take its blocks in order, beginning anew after the last one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.running import running_total
from sensorkit.llm.storage import settle

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2048
#: Parts of a stream that are summed apart, so that one source is many tasks' work.
STREAM_PARTS = 4096
SLOTS_PER_PART = 4096


class Mix(NamedTuple):
    """``documents``: id, size, source_size, target; ``pieces``: slot, id, first_word, n_words."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add each source's ``target``: its weight's part of ``share`` times all words, at most ``most`` times its own.

    What a source cannot take goes to the others by weight.  So all sources
    below their limit get the same number of words per weight, the level; in
    order of limit per weight, it is that of the first source that it does not fill.
    """
    limit, ratio = most * F.col("source_size"), most * F.col("source_size") / F.col("weight")
    rows = Window.orderBy("_ratio", "source_no")
    everything = Window.partitionBy()
    sources = sources.withColumns({"_limit": limit, "_ratio": ratio})
    full = F.coalesce(F.sum("_limit").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rows.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    sources = sources.withColumn("_level", level).withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(everything)["_level"])
    return sources.withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("weight"), "_limit"))).drop("_limit", "_ratio", "_level")


def golden_step(slots: int) -> int:
    """The number closest to ``slots`` over the golden ratio that has no common factor with it.

    Multiples of it visit every place below ``slots`` once, as evenly as golden-ratio points do.
    """
    step = round(slots * (math.sqrt(5) - 1) / 2)
    return next(g for d in range(slots + 2) for g in (step - d, step + d) if g > 0 and math.gcd(g, slots) == 1)


def _schedule(sources: DataFrame, block: int) -> DataFrame:
    """Slots with the source, the block and the words of it that each takes."""
    spark = sources.sparkSession
    blocks, words = F.ceil(F.col("source_size") / block), F.round("target").cast("long")
    sources = sources.where(words > 0).select("source_no", blocks.alias("blocks"), F.floor(words / F.col("source_size")).alias("rounds"), (words % F.col("source_size")).alias("rest"))
    sources = sources.withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block))
    sources = sources.withColumn("high", F.sum("slots").over(Window.orderBy("source_no"))).withColumn("low", F.col("high") - F.col("slots"))
    total = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    point = (F.col("slot").cast("decimal(19,0)") * F.lit(golden_step(total) if total else 1).cast("decimal(19,0)")) % F.lit(max(total, 1))
    slots = spark.range(total).select(F.col("id").alias("slot")).withColumn("point", point.cast("long")).withColumn("stretch", F.floor(F.col("point") / SLOTS_PER_PART))
    stretches = F.sequence(F.floor(F.col("low") / SLOTS_PER_PART), F.floor((F.col("high") - 1) / SLOTS_PER_PART))
    slots = slots.join(sources.withColumn("stretch", F.explode(stretches)), "stretch").where("point >= low and point < high")
    slots = running_total(slots.withColumn("part", F.floor(F.col("slot") / SLOTS_PER_PART)), "source_no", "part", ["slot"], F.lit(1), "rank")
    number = F.col("rank") % F.col("blocks")
    last = F.floor(F.col("rank") / F.col("blocks")) == F.col("rounds")
    return slots.select("slot", "source_no", number.alias("block"), F.when(last, F.least(F.lit(block), F.col("rest") - number * block)).otherwise(block).alias("limit"))


def mix_sources(docs: DataFrame, weights: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", share: float = 1.5, most: float = 2.0, block: int = BLOCK_WORDS, seed: int = 0) -> Mix:
    """Plan a mix of ``share`` times the words of ``docs``, with sources by ``weights`` (``source``, ``weight``).

    No source, and so no document, is taken more than ``most`` times (a whole
    number).  A piece is a run of ``n_words`` words of a document from its word
    ``first_word`` on; pieces of a slot belong together, and slots follow each
    other.  Words are runs of characters other than white space.  Null texts have
    none and no pieces.  A null source is a source.  Sources without a positive weight
    are left out of the mix, with target 0.  The same rows give the same mix.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = settle(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")))
    weights = weights.select(F.col("source").alias("_source"), "weight").where("weight > 0")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, sources.source.eqNullSafe(weights["_source"]), "left").drop("_source")
    sources = sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    chosen = source_targets(sources.where("weight > 0"), share, most)
    sources = settle(chosen.unionByName(sources.where("weight is null").withColumn("target", F.lit(0.0))))

    same = sized.source.eqNullSafe(sources.source)
    documents = settle(sized.join(sources.drop("weight"), same).select("id", "size", "source_no", "source_size", "target"))
    order = F.xxhash64(F.lit(seed), "id")
    placed = documents.where("size > 0 and target > 0").withColumns({"order": order, "part": F.pmod(order, F.lit(STREAM_PARTS))})
    placed = running_total(placed, "source_no", "part", ["order", "id", "size"], F.col("size"), "begin")
    blocks = F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))
    cut = placed.select("id", "source_no", "begin", "size", F.explode(blocks).alias("block"))
    cut = cut.join(_schedule(sources, block), ["source_no", "block"])
    first = F.greatest(F.col("begin"), F.col("block") * block)
    until = F.least(F.col("begin") + F.col("size"), F.col("block") * block + F.col("limit"))
    pieces = cut.select("slot", F.col("id"), (first - F.col("begin")).alias("first_word"), (until - first).alias("n_words")).where("n_words > 0")
    return Mix(documents.drop("source_no"), pieces)
