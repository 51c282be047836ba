"""Conversations as training text, cut into windows that keep to a token budget.

Running totals of the turns' tokens decide where a window begins, always at a
turn.  Every window holds the system turn and some history before its new
turns.  The loss mask covers the texts of new assistant turns only, so each is
learnt once.

A turn is written as ``<|start|>role<|message|>text<|end|>``.  Control strings
inside roles and texts, also those of other common templates, get a backslash
after their first character; ``unescape`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorkit.llm.running import running_total
from sensorkit.llm.storage import settle

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

#: What follows the first character of a control string: <|...  <s>  </s>  [INST]  [/INST]  <<SYS>>  <</SYS>>
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
#: Turns of one conversation that are summed in one task.
TURNS_PER_PART = 4096


def escape(text: Column) -> Column:
    """Add a backslash after the first character of each control string, and of each that already has backslashes there."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def most_tokens(role: Column, text: Column) -> Column:
    """The turn's size in bytes: no vocabulary that covers all bytes needs more tokens, in any language."""
    return F.octet_length(escape(role)) + F.octet_length(escape(text)) + len(START + MESSAGE + END)


def chat_windows(turns: DataFrame, *, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", budget: int = 8192, history: int = 1024) -> DataFrame:
    """Return (conversation, ``window``, ``formatted``, ``n_context``, ``loss``) for conversations of rows by turn.

    A window has at most ``budget`` tokens, unless one turn with its context has
    more; turns are never cut.  Tokens are counted by an upper bound, a token for each
    byte, so English windows are about a quarter full; multiply ``budget`` and ``history`` to fill
    them if your vocabulary allows.  ``n_context`` counts the repeated turns at its
    start: the system turn (a first turn with the role system) and as many
    earlier turns as fit into ``history`` tokens.  ``loss`` lists stretches of
    characters (``begin`` from 0, ``length``).  Null roles and texts are empty.
    Other columns are ignored; an empty table gives an empty one.
    Rows with equal or null turns follow each other by role, then by text; nulls come first.
    """
    # A struct keeps conversations with a null id together in joins.
    rows = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(2**60)))
    rows = running_total(rows.withColumns({"tokens": most_tokens(F.col("role"), F.col("text")), "part": part}), "conv", "part", [F.asc_nulls_first("turn"), "role", "text"], F.col("tokens"), "begin").drop("part", "turn")

    is_system = F.expr("begin = 0 and role = 'system'")
    room = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(1))
    rows = rows.join(rows.where(is_system).select("conv", F.col("tokens").alias("system_tokens")), "conv", "left").withColumn("room", room)
    # Turns inside one stretch of ``room`` tokens share a window; one that runs over its end has its own.
    first, last = F.floor(F.col("begin") / F.col("room")), F.floor((F.col("begin") + F.col("tokens") - 1) / F.col("room"))
    rows = settle(rows.withColumn("window", 2 * first + (first != last).cast("int")).select("conv", "window", "begin", "role", "text"))
    windows = rows.groupBy("conv", "window").agg(F.min("begin").alias("from"))

    near = windows.withColumn("cell", F.floor(F.col("from") / max(history, 1)))
    earlier = rows.where(~is_system).drop("window").withColumn("cell", F.explode(F.array(*[F.floor(F.col("begin") / max(history, 1)) + k for k in (0, 1)])))
    earlier = earlier.join(near, ["conv", "cell"]).where((F.col("begin") < F.col("from")) & (F.col("from") - F.col("begin") <= history))
    kept = rows.where(is_system).drop("window").join(windows.where("from > 0"), "conv")

    columns = ["conv", "window", "begin", "role", "text"]
    turns_ = rows.select(*columns, F.lit(False).alias("again")).union(earlier.select(*columns, F.lit(True))).union(kept.select(*columns, F.lit(True)))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    turns_ = turns_.withColumns({"head": head, "body": escape(F.col("text"))}).withColumn("formatted", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv", "window").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum(F.length("formatted")).over(before), F.lit(0)) + F.length("head")
    target = F.when(~F.col("again") & (F.col("role") == "assistant"), F.struct(place.alias("begin"), F.length("body").cast("long").alias("length")))
    whole = turns_.select("conv", "window", "again", F.struct("begin", "formatted", target.alias("loss")).alias("part")).groupBy("conv", "window").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.count_if("again").alias("n_context"))
    return whole.select(F.col("conv.id").alias(conv_col), "window", F.array_join("parts.formatted", "").alias("formatted"), "n_context", F.array_compact("parts.loss").alias("loss"))


def read_windows(windows: DataFrame, *, conv_col: str = "conv_id") -> DataFrame:
    """Read ``chat_windows`` back, without what is repeated.

    Returns per window its ``turns`` (``role``, ``text``) and ``targets``, the texts under the loss mask.
    """
    parts = F.split("formatted", r"<\|end\|>")
    new = F.slice(parts, F.col("n_context").cast("int") + 1, F.size(parts) - 1 - F.col("n_context").cast("int"))
    halves = lambda t: F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|message\|>")
    turn = lambda t: F.struct(unescape(halves(t)[0]).alias("role"), unescape(halves(t)[1]).alias("text"))
    target = lambda s: unescape(F.substr(F.col("formatted"), (s["begin"] + 1).cast("int"), s["length"].cast("int")))
    return windows.select(conv_col, "window", F.length("formatted").alias("chars"), F.transform(new, turn).alias("turns"), F.transform("loss", target).alias("targets"))
