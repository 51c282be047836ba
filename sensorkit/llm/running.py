"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, part: str, order: list[str | Column], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows of the group before this one, by part and then by ``order``.

    Rows meet in one task only by group and part; over a whole group, only the parts' sums do.
    """
    df = df.withColumn("_value", value)
    sums = df.groupBy(group, part).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum("_value").over(inside), F.lit(0))
    return df.join(before, [group, part]).withColumn(name, total).drop("_value", "_before")
