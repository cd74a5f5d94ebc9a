"""Prices over time: monthly bars, returns and risk per symbol, and indices of
symbol lists.  All work on de-duplicated bars, so a window over one symbol is
bounded by its calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from .bars import PRICE_FIELDS, drop_empty_bars

TRADING_DAYS_PER_YEAR = 252


def monthly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and calendar month that has a bar with any value.

    First open, last close and adjusted close, extremes of high and low, total
    volume; missing values are passed over.  One aggregate with partial
    combining, no window.
    """
    days = drop_empty_bars(bars.withColumns({c: nan_to_null(F.col(c)) for c in PRICE_FIELDS}))

    def dated(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.col("date"))

    return (days.groupBy("symbol", F.trunc("date", "month").alias("month"))
            .agg(F.min_by("open", dated("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
                 F.max_by("close", dated("close")).alias("close"),
                 F.max_by("adj_close", dated("adj_close")).alias("adj_close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("bars"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def daily_prices(bars: DataFrame) -> DataFrame:
    """``symbol, date, basis, price, ret``: the adjusted close where the symbol
    has any usable one, else the close, and its change from the previous price.

    Prices that are missing or not above zero are skipped, never filled.
    """
    series = Window.partitionBy("symbol")

    def usable(c: str) -> Column:
        return F.when(nan_to_null(F.col(c)) > 0, F.col(c))

    adjusted = F.count(usable("adj_close")).over(series) > 0
    rows = bars.select("symbol", "date", F.when(adjusted, F.lit("adj_close")).otherwise(F.lit("close")).alias("basis"),
                       F.when(adjusted, usable("adj_close")).otherwise(usable("close")).alias("price"))
    previous = F.lag("price").over(series.orderBy("date"))
    return rows.where(F.col("price").isNotNull()).withColumn("ret", F.col("price") / previous - 1)


def performance_summary(prices: DataFrame) -> DataFrame:
    """Per symbol, the return over one and five years, yearly volatility and
    the deepest fall from an earlier peak."""
    series = Window.partitionBy("symbol")
    so_far = series.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = prices.withColumns({"_last": F.max("date").over(series),
                               "_drawdown": F.col("price") / F.max("price").over(so_far) - 1})

    def since(months: int) -> Column:
        base = F.max_by("price", F.when(F.col("date") <= F.add_months("_last", -months), F.col("date")))
        return F.max_by("price", "date") / base - 1

    return rows.groupBy("symbol").agg(
        F.first("basis").alias("basis"), F.max("date").alias("last_date"), F.max_by("price", "date").alias("last_price"),
        since(12).alias("return_1y"), since(60).alias("return_5y"),
        (F.stddev_samp("ret") * F.sqrt(F.lit(TRADING_DAYS_PER_YEAR))).alias("volatility"),
        F.min("_drawdown").alias("max_drawdown"))


def source_index(prices: DataFrame, members: DataFrame) -> DataFrame:
    """A daily index per source in which every member weighs the same.

    ``members`` holds distinct ``source_name, symbol``.  Returns are averaged by
    source and date with partial aggregates, so a source of many symbols is
    spread over its dates; only its daily means, one row per date, are
    multiplied up in order.
    """
    returns = prices.where(F.col("ret").isNotNull()).select("symbol", "date", "ret")
    means = (returns.join(members, "symbol").groupBy("source_name", "date")
             .agg(F.count(F.lit(1)).alias("members"), F.avg("ret").alias("mean_return")))
    so_far = Window.partitionBy("source_name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return means.withColumn("index_level", 100 * F.exp(F.sum(F.log1p("mean_return")).over(so_far)))


def gaps_by_calendar(bars: DataFrame, profiles: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Per series, the trading days of its exchange that have no bar.

    Every day of a calendar's span carries the number of trading days up to it.
    Bars look theirs up by exchange and date, and the gap between two of them is
    a difference of numbers: no range join, no row per missing day.
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("_at").desc(), "exchange")
    exchange_of = (profiles.where(F.col("exchange").isNotNull()).groupBy("symbol", "exchange")
                   .agg(F.max("fetched_at").alias("_at"))
                   .withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").select("symbol", "exchange"))

    open_days = trading_days.select("exchange", F.col("trade_date").alias("date")).distinct()
    spans = open_days.groupBy("exchange").agg(F.min("date").alias("_open_from"), F.max("date").alias("_open_to"),
                                              F.count(F.lit(1)).alias("_days"))
    up_to = Window.partitionBy("exchange").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = (spans.select("exchange", F.explode(F.sequence("_open_from", "_open_to")).alias("date"))
                .join(open_days.withColumn("_open", F.lit(1)), ["exchange", "date"], "left")
                .withColumn("_open", F.coalesce("_open", F.lit(0)))
                .withColumn("_number", F.sum("_open").over(up_to)))

    rows = (bars.select("symbol", "date").join(exchange_of, "symbol", "left")
            .join(spans, "exchange", "left").join(numbered, ["exchange", "date"], "left"))
    number = F.coalesce("_number", F.when(F.col("date") > F.col("_open_to"), F.col("_days")), F.lit(0))
    rows = rows.select("symbol", "exchange", "date", F.col("_days").isNotNull().alias("_known"), number.alias("_number"),
                       (F.coalesce("_open", F.lit(0)) == 1).alias("_open"),
                       F.col("date").between(F.col("_open_from"), F.col("_open_to")).alias("_inside"))
    series = Window.partitionBy("symbol")
    before = series.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    own = F.when(F.col("_open"), F.col("_number"))
    rows = rows.withColumns({"_own": own, "_base": F.min(F.col("_number") - F.col("_open").cast("int")).over(series)})
    rows = rows.withColumn("_gap", F.col("_own") - 1 - F.coalesce(F.max("_own").over(before), F.col("_base")))
    per = rows.groupBy("symbol").agg(
        F.first("exchange").alias("exchange"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.first("_known").alias("_known"), (F.max("_number") - F.first("_base")).alias("expected_days"),
        F.count("_own").alias("_present"), F.count_if(F.col("_gap") > 0).alias("_gaps"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("_longest"),
        (F.max("_number") - F.coalesce(F.max("_own"), F.first("_base"))).alias("_tail"),
        F.count_if(F.col("_inside") & ~F.col("_open")).alias("off_calendar_bars"))
    figures = {"expected_days": F.col("expected_days"), "missing_days": F.col("expected_days") - F.col("_present"),
               "gaps": F.col("_gaps") + (F.col("_tail") > 0).cast("int"), "longest_gap": F.greatest("_longest", "_tail"),
               "off_calendar_bars": F.col("off_calendar_bars")}
    return per.select("symbol", "exchange", "start_date", "end_date",
                      *[F.when(F.col("_known"), v).cast("bigint").alias(k) for k, v in figures.items()],
                      F.when(F.col("_known") & (F.col("expected_days") > 0),
                             F.col("_present") / F.col("expected_days")).alias("coverage"))
