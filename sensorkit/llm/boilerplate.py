"""Remove lines that many sites share, such as licence notes, menus and footers.

A line's spread is the number of different sites that have it.  Each line hash
gathers a HyperLogLog sketch of its sites; sketches of parts of the data merge,
so even a line on every page costs one small sketch per task.  Where the
estimate is too close to the threshold to decide, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorkit.llm.storage import settle

#: Sketches of 2^12 registers have a standard error of 1.6 %; four of them leave a sketch no doubt.
REGISTERS = 12
MARGIN = 4 * 1.04 / 2 ** (REGISTERS / 2)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _key(line: Column) -> Column:
    """Hash of a line without regard to case and outer blanks; null for blank lines, which always stay."""
    bare = F.trim(F.lower(line), F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return the ``key`` of each line that ``min_sites`` different sites or more have; ``lines`` has ``key`` and ``site``."""
    spread = settle(lines.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(REGISTERS))).alias("sites")).where(F.col("sites") >= min_sites * (1 - MARGIN) - 1))
    sure = F.col("sites") > min_sites * (1 + MARGIN) + 1
    near = lines.join(spread.where(~sure), "key", "left_semi").distinct().groupBy("key").count().where(F.col("count") >= min_sites)
    return spread.where(sure).select("key").union(near.select("key"))


def remove_boilerplate(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source", min_sites: int = 10) -> DataFrame:
    """Return ``docs`` without the lines that ``min_sites`` sites or more share, and two more columns.

    ``n_lines`` is the number of lines before, ``n_removed`` of those taken out.
    A null site counts as one site.  A null text stays null, with no lines.
    Repeated rows are cleaned alike.  Rows whose id is null are cleaned too.
    Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    site = F.xxhash64(F.col(site_col).isNull(), site_col)
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col(text_col)), _key), lambda k: k.isNotNull()))
    lines = settle(docs.select(F.col(id_col).alias("id"), site.alias("site"), F.explode(keys).alias("key")))
    known = settle(widespread_lines(lines.select("key", "site"), min_sites))
    found = lines.join(known, "key", "left_semi").groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias("_keys"))

    kept = F.when(F.col("_keys").isNull(), _lines(F.col(text_col))).otherwise(F.filter(_lines(F.col(text_col)), lambda line: ~F.coalesce(F.array_contains("_keys", _key(line)), F.lit(False))))
    size = lambda parts: F.when(F.col(text_col).isNull(), 0).otherwise(F.size(parts))
    cleaned = docs.join(found, docs[id_col].eqNullSafe(found["_id"]), "left").withColumn("_kept", kept)
    cleaned = cleaned.withColumns({"n_lines": size(_lines(F.col(text_col))), "n_removed": size(_lines(F.col(text_col))) - size(F.col("_kept")), text_col: F.array_join("_kept", "\n")})
    return cleaned.drop("_id", "_keys", "_kept")
