"""Backtest of a momentum strategy on lists of symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .selection import ranked


def monthly_closes(bars: DataFrame) -> DataFrame:
    """``symbol``, ``month`` and ``price``, the month's last close above 0."""
    return (bars.where((F.col("close") > 0) & ~F.isnan("close")).groupBy("symbol", F.trunc("date", "month").alias("month"))
            .agg(F.max_by("close", "date").alias("price")))


def momentum_backtest(closes: DataFrame, members: DataFrame, one_in: int = 5, lookback: int = 12) -> DataFrame:
    """Every month, hold the one in ``one_in`` members of each source that rose most over the ``lookback`` months before.

    ``closes`` are ``monthly_closes`` on one price basis, ``members`` distinct
    ``source_name, symbol``.  A symbol is a candidate for a month if it has a
    price in the month before and ``lookback`` months before that; without one in the month
    itself it returns 0.  Only earlier prices decide what is held, so later
    ones change no month's returns.  Candidates are ranked over many tasks, as
    one source may list a large share of all symbols.
    """
    series = Window.partitionBy("symbol").orderBy("_number")

    def price(months: int) -> Column:
        return F.max("price").over(series.rangeBetween(months, months))

    # a row stands for the decision at the end of its month
    rows = closes.withColumn("_number", F.year("month") * 12 + F.month("month")).select(
        "symbol", "month", (F.col("price") / price(-lookback) - 1).alias("momentum"),
        F.coalesce(price(1) / F.col("price") - 1, F.lit(0.0)).alias("return"))
    rows = ranked(rows.join(members, "symbol"), ["source_name", "month"], [F.col("momentum").desc_nulls_last(), F.col("symbol")])

    months = rows.groupBy("source_name", "month").agg(F.count("momentum").alias("candidates")) \
        .withColumn("held", F.ceil(F.col("candidates") / one_in)) \
        .withColumn("_last", F.max("month").over(Window.partitionBy("source_name"))) \
        .where("candidates > 0 AND month < _last")
    returns = rows.where(F.col("momentum").isNotNull()).join(months, ["source_name", "month"]) \
        .groupBy("source_name", "month", "candidates", "held") \
        .agg(F.avg(F.when(F.col("rank") < F.col("held"), F.col("return"))).alias("strategy_return"), F.avg("return").alias("source_return"))
    so_far = Window.partitionBy("source_name").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return returns.select("source_name", F.add_months("month", 1).alias("month"), "candidates", "held", "strategy_return", "source_return") \
        .withColumn("strategy_level", 100 * F.product(1 + F.col("strategy_return")).over(so_far))
