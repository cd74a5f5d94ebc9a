"""Exact ranks and order statistics without gathering all values, or all of a group, in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved

#: Equal ranges into which the values are cut; one task sees a row for each, and another the values of one range.
RANGES = 10_000


def exact_median(rows: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """One row with ``median``: the middle value of ``column``, or the mean of the two in the middle; null without values.

    Values lie between ``low`` and ``high``.  They are counted per range, which
    tells in which one the middle lies, and only that range's distinct values
    are put in order.
    """
    values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    values = values.withColumn("range", F.least(F.floor((F.col("value") - low) / (high - low) * RANGES), F.lit(RANGES - 1)))
    ranges = values.groupBy("range").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    upto = F.sum("n").over(Window.partitionBy(F.lit(0)).orderBy("range"))
    ranges = ranges.select("range", (upto - F.col("n")).alias("before"), upto.alias("upto"),
                           F.floor((total + 1) / 2).alias("first"), F.floor((total + 2) / 2).alias("second"))
    middle = ranges.where("before < second AND upto >= first").drop("upto")
    until = F.col("before") + F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    placed = values.join(F.broadcast(middle), "range").select("value", "first", "second", (until - F.col("n")).alias("before"), until.alias("until"))
    hits = [F.when(F.col(r).between(F.col("before") + 1, F.col("until")), F.col("value")) for r in ("first", "second")]
    return placed.agg(((F.max(hits[0]) + F.max(hits[1])) / 2).alias("median"))


def ranked(rows: DataFrame, groups: list[str], order: list[str | Column]) -> DataFrame:
    """``rows`` with ``rank``, the position of each within its group from 0 on.

    Rows are sorted by range over many tasks, and each partition's rows of a
    group are numbered on from those before.  Group columns hold no nulls.
    """
    rows = saved(rows.repartitionByRange(*groups, *order).sortWithinPartitions(*groups, *order)
                 .withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_id", 33))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*groups, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    return rows.join(starts, [*groups, "_part"]) \
        .withColumn("rank", F.col("_id") - F.col("_first") + F.col("_before")).drop("_id", "_part", "_first", "_before")
