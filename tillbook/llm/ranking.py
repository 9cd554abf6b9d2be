"""Positions in a sorted table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.staging import staged

# Row ids number the rows of a partition in their low bits.
ROW_BITS = 33


def with_places(df: DataFrame, group: list[str], order: list[Column], name: str) -> DataFrame:
    """Add ``place`` (0, 1, ... in ``order``) and ``n`` (rows) within each group.

    Rows are dealt out by ranges of group and order, so a group of any size
    spreads over many tasks, each of which sorts its own range. Only one row per
    range and group is needed to shift the ranges' numbers.
    """
    keys = [*map(F.col, group), *order]
    rows = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("row", ROW_BITS))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(*group, "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    shifts = runs.select(*group, "part", F.sum("size").over(whole).alias("n"),
                         (F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(shifts, [*group, "part"])
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift"))
