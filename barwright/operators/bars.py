"""Operators on provider bars: the long table of daily OHLCV rows of every
symbol (``symbol, bar_time, open, high, low, close, adj_close, volume, seq,
fetched_at``).

Partitioning
------------
Raw bars are skewed: one symbol may carry a large share of all rows because
its history is delivered many times.  Everything that reduces raw rows
therefore groups by ``(symbol, date)`` (or aggregates with partial, map-side
combining), never by ``symbol`` alone.  Only after de-duplication, when a
series holds at most one row per calendar day, do per-symbol windows run; a
de-duplicated series is bounded by its calendar span (a few tens of thousands
of rows), whatever the delivery volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved

from ..functions.dates import bar_date
from ..functions.numbers import nan_to_null

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
VALUE_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")
OHLCV_FIELDS = ("open", "high", "low", "close", "volume")


def with_date(quotes: DataFrame) -> DataFrame:
    """Add ``date``: the date part of ``bar_time`` (exchange-local midnight
    with the zone dropped, so the date part is the trading day)."""
    return quotes.withColumn("date", bar_date(F.col("bar_time")))


# Largest symbol list broadcast to the bar scan; beyond it the bars are
# reduced by (symbol, date) first and joined by a shuffle.
MAX_BROADCAST_SYMBOLS = 1_000_000


def symbol_list(symbols: DataFrame, materialise: bool = True) -> tuple[DataFrame, int]:
    """Distinct symbols and their count, so the caller can decide whether a
    broadcast is safe.  Unless the input is already materialised, the list is
    checkpointed first so counting it does not recompute its lineage twice."""
    listed = symbols.select("symbol").distinct()
    if materialise:
        listed = saved(listed)
    return listed, listed.count()


def daily_groups(quotes: DataFrame) -> DataFrame:
    """One row per (symbol, date) of raw bars: the earliest delivery, the
    number of deliveries and per-column non-null counts (NaN as null).

    The single reduction of raw bars: a hash aggregate with map-side partial
    aggregation, keyed by (symbol, date) so a hot symbol spreads over its dates.
    """
    counts = [F.count(nan_to_null(F.col(c).cast("double"))).alias(f"_nn_{c}") for c in OHLCV_FIELDS]
    return (with_date(quotes).groupBy("symbol", "date")
            .agg(*_earliest_values(), F.count(F.lit(1)).alias("_n"), *counts))


def _earliest_values() -> list[Column]:
    """Each value column at the least seq.  Deliveries sharing a seq are
    exact copies, so per-column picks come from one row; primitive buffers
    keep the aggregate a hash aggregate with map-side combining."""
    return [F.min_by(F.col(c), F.col("seq")).alias(c) for c in VALUE_FIELDS] + [F.min("seq").alias("seq")]


def _gate_verdict(agg: DataFrame, min_rows: int, keys) -> DataFrame:
    null_columns = F.filter(
        F.array(*[F.when(F.col(f"_nn_{c}") == 0, F.lit(c)) for c in OHLCV_FIELDS]),
        lambda x: x.isNotNull(),
    )
    reason = (F.when(F.col("raw_rows") < min_rows, F.lit("too_few_rows"))
              .when(F.size(null_columns) > 0, F.lit("all_null_column")))
    return agg.select(*keys, F.col("raw_rows").cast("bigint").alias("raw_rows"),
                      reason.isNull().alias("accepted"), reason.alias("reason"),
                      null_columns.alias("null_columns"))


def dedupe_bars(quotes: DataFrame) -> DataFrame:
    """One bar per (symbol, date): the earliest delivered (least ``seq``).

    Values are carried unchanged (NaN included); ``dropped`` counts the other
    deliveries of the same bar.  A hash aggregate with partial aggregation, so
    replays collapse before the shuffle and a hot symbol spreads over its dates.
    """
    return (
        with_date(quotes)
        .groupBy("symbol", "date")
        .agg(*_earliest_values(), F.count(F.lit(1)).alias("_n"))
        .select("symbol", "date", *VALUE_FIELDS, "seq", (F.col("_n") - 1).alias("dropped"))
    )


def gate_series(quotes: DataFrame) -> DataFrame:
    """Accept or reject each raw series before cleaning.

    ``too_few_rows`` under ``min_rows`` raw rows (repeats and replays count),
    else ``all_null_column`` when an OHLCV column is null (or NaN) in every row.
    """
    return gate_series_with(quotes, min_rows=10)


def gate_series_with(quotes: DataFrame, min_rows: int = 10,
                     keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    counts = [F.count(nan_to_null(F.col(c).cast("double"))).alias(f"_nn_{c}") for c in OHLCV_FIELDS]
    agg = quotes.groupBy(*keys).agg(F.count(F.lit(1)).alias("raw_rows"), *counts)
    return _gate_verdict(agg, min_rows, keys)


def fill_gaps(bars: DataFrame, limit: int = 3, direction: str = "future",
              keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Fill short runs of nulls in each value column of de-duplicated series.

    With ``direction="future"`` (the stored-file behaviour) rows are taken
    newest first, so a missing value takes the nearest *later* value; this
    looks ahead in time and is kept for compatibility.  ``direction="past"``
    fills from the nearest earlier value instead.  At most ``limit`` nulls of
    a run are filled; NaN counts as null.  Row count is unchanged.
    """
    order = F.col("date").desc() if direction == "future" else F.col("date").asc()
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-limit, Window.currentRow)
    present = [c for c in VALUE_FIELDS if c in bars.columns]
    filled = {c: F.last(_missing_as_null(c), ignorenulls=True).over(w) for c in present}
    return bars.withColumns(filled)


def fill_gaps_in_slices(bars: DataFrame, slice_: Column, order: str = "date", limit: int = 3, direction: str = "future",
                        keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """As ``fill_gaps``, for series too long for one task, such as intraday bars.

    ``slice_`` cuts each series into stretches of time that rise with
    ``order``, e.g. months.  A slice is filled by itself, with the nearest
    ``limit`` rows of the slices it takes values from beside it; only these
    edge rows of a series are ever ordered together.
    """
    own, near = [*keys, "_slice"], F.col(order).asc() if direction == "future" else F.col(order).desc()
    far = F.col(order).desc() if direction == "future" else F.col(order).asc()
    rows = bars.withColumn("_slice", slice_)
    edges = rows.withColumn("_at", F.row_number().over(Window.partitionBy(*own).orderBy(near))).where(F.col("_at") <= limit).drop("_at")
    # the slices just left behind when the next edge rows come up
    before = Window.partitionBy(*keys).orderBy(near).rowsBetween(-limit, -1)
    left = F.filter(F.array_distinct(F.collect_list("_slice").over(before)), lambda s: s != F.col("_slice"))
    visits = edges.withColumn("_left", left).withColumn("_slice", F.explode("_left")).drop("_left").withColumn("_own", F.lit(False))
    w = Window.partitionBy(*own).orderBy(far).rowsBetween(-limit, Window.currentRow)
    filled = {c: F.last(_missing_as_null(c), ignorenulls=True).over(w) for c in VALUE_FIELDS if c in bars.columns}
    return rows.withColumn("_own", F.lit(True)).unionByName(visits).withColumns(filled).where("_own").select(*bars.columns)


def _missing_as_null(c: str) -> Column:
    col = F.col(c)
    return col if c == "volume" else nan_to_null(col)


def drop_empty_bars(bars: DataFrame) -> DataFrame:
    """Drop rows whose five OHLCV values are all null (adj_close not considered)."""
    return bars.where(F.coalesce(*[F.col(c).cast("double") for c in OHLCV_FIELDS]).isNotNull())


def clean_bars(quotes: DataFrame) -> DataFrame:
    """De-duplicate, gap-fill and drop empty rows: the cleaned provider series."""
    deduped = dedupe_bars(quotes).select("symbol", "date", *VALUE_FIELDS)
    return drop_empty_bars(fill_gaps(deduped))


def series_extent(bars: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """First and last date, row count and span in days and years per series."""
    return (
        bars.groupBy(*keys)
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
             F.count(F.lit(1)).alias("rows"))
        .withColumn("span_days", F.datediff("end_date", "start_date"))
        .withColumn("span_years", F.col("span_days") / F.lit(365.25))
    )


def merge_extents(extents: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Extents of whole series from those of parts that share no bars."""
    return (extents.groupBy(*keys)
            .agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("rows").alias("rows"))
            .withColumn("span_days", F.datediff("end_date", "start_date"))
            .withColumn("span_years", F.col("span_days") / F.lit(365.25)))


def coverage_expr(rows: Column, span_days: Column) -> Column:
    """Rows against an estimate of trading days (70% of calendar days), 0-1, 4 places."""
    est = F.greatest(F.lit(1.0), F.lit(0.7) * (span_days + F.lit(1)))
    return F.round(F.least(F.lit(1.0), rows / est), 4)


def coverage_score(extent: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    return extent.select(*keys, "rows", coverage_expr(F.col("rows"), F.col("span_days")).alias("coverage"))


def newest_first(bars: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Position of each bar in its series ordered by date descending (rn from 1)."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return bars.withColumn("rn", F.row_number().over(w))


def _differs(c: str) -> Column:
    """True when the group's values of c are not all equal (null equals null)."""
    v = nan_to_null(F.col(c))
    has_null = F.count(F.lit(1)) > F.count(v)
    return F.coalesce(F.min(v) != F.max(v), F.lit(False)) | (has_null & (F.count(v) > 0))


def restatement_audit(quotes: DataFrame) -> DataFrame:
    """Bars delivered more than once whose close or adj_close changed between
    deliveries, with the first and last delivered values."""
    def pick(fn, c):
        return nan_to_null(fn(F.col(c), F.col("seq")))

    agg = (
        with_date(quotes)
        .groupBy("symbol", "date")
        .agg(F.count_distinct("seq").alias("deliveries"),
             (_differs("close") | _differs("adj_close")).alias("_changed"),
             pick(F.min_by, "close").alias("first_close"),
             pick(F.max_by, "close").alias("last_close"),
             pick(F.min_by, "adj_close").alias("first_adj_close"),
             pick(F.max_by, "adj_close").alias("last_adj_close"))
        .where((F.col("deliveries") >= 2) & F.col("_changed"))
    )
    change = F.when(F.col("first_close") != 0,
                    F.col("last_close") / F.col("first_close") - F.lit(1.0))
    return agg.select("symbol", "date", "deliveries", "first_close", "last_close",
                      "first_adj_close", "last_adj_close", change.alias("close_change"))


def late_corrections(quotes: DataFrame, min_lag_days: int = 30) -> DataFrame:
    """Bars with a delivery arriving more than ``min_lag_days`` whole days
    after the bar's first delivery."""
    agg = (
        with_date(quotes)
        .groupBy("symbol", "date")
        .agg(F.min("fetched_at").alias("first_fetched_at"),
             F.max("fetched_at").alias("last_fetched_at"),
             F.count_distinct("seq").alias("deliveries"))
        .withColumn("lag_days",
                    F.expr("timestampdiff(DAY, first_fetched_at, last_fetched_at)").cast("int"))
    )
    return agg.where(F.col("lag_days") > min_lag_days).select(
        "symbol", "date", "first_fetched_at", "last_fetched_at", "lag_days", "deliveries")


def select_history(quotes: DataFrame, symbols: DataFrame, start=None, end=None) -> DataFrame:
    """Provider bars of the requested symbols, unchanged.

    Without ``end`` the whole history is returned (``start`` is ignored, as
    the download path does); with it, dates in ``[start, end)``.  ``symbols``
    has one column ``symbol``; the semi join lets Spark broadcast it when it
    is small and push a runtime filter into the bar scan.
    """
    bars = quotes
    if end is not None:
        # on the raw timestamp, so the range reaches the Parquet scan as a pushed filter:
        # date < end  <=>  bar_time < end at midnight (and likewise for start)
        bars = bars.where(F.col("bar_time") < F.lit(end).cast("date").cast("timestamp_ntz"))
        if start is not None:
            bars = bars.where(F.col("bar_time") >= F.lit(start).cast("date").cast("timestamp_ntz"))
    bars = with_date(bars)
    listed, n = symbol_list(symbols)
    # within the bound the list is broadcast and the bars are never shuffled;
    # beyond it a shuffle join runs and adaptive execution splits a hot symbol
    listed = F.broadcast(listed) if n <= MAX_BROADCAST_SYMBOLS else listed
    bars = bars.join(listed, "symbol", "left_semi")
    return bars.select("symbol", "date", *VALUE_FIELDS, "seq")


def trading_gaps(bars: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Per series: weekdays inside its span that have no bar, how many gaps
    they form and the longest one (in weekdays).  Holidays count as gaps; the
    point is to tell thin series from complete ones.  A lag over each
    de-duplicated series (bounded by its calendar span), then a per-series
    aggregate on the same partitioning."""
    w = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag("date").over(w)
    between = F.when(F.datediff(F.col("date"), prev) > 1,
                     F.size(F.filter(F.sequence(F.date_add(prev, 1), F.date_sub(F.col("date"), 1)),
                                     lambda d: F.dayofweek(d).between(2, 6)))).otherwise(F.lit(0))
    gaps = bars.select(*keys, "date", between.alias("_missing"))
    return (gaps.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("bars"), F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.sum("_missing").cast("bigint").alias("missing_weekdays"),
                 F.count_if(F.col("_missing") > 0).alias("gaps"),
                 F.max("_missing").cast("int").alias("longest_gap")))


def split_candidates(bars: DataFrame, jump: float = 1.8, tolerance: float = 0.05) -> DataFrame:
    """Bars whose unadjusted close moved from the previous bar by a
    split-like factor: at least ``jump`` up or down, and within ``tolerance``
    (relative, and 0.25 at most) of a whole number, as 2-for-1 or 1-for-3 splits do.  These are
    the raw prices that need a split factor before returns are computed."""
    w = Window.partitionBy("symbol").orderBy("date")
    present = bars.where(F.col("close").isNotNull() & ~F.isnan("close") & (F.col("close") != 0))
    rows = present.select("symbol", "date", "close",
                          F.lag("date").over(w).alias("prev_date"), F.lag("close").over(w).alias("prev_close"))
    ratio = F.col("close") / F.col("prev_close")
    factor = F.when(ratio >= 1, ratio).otherwise(1 / ratio)
    whole = F.round(factor, 0)
    hit = (factor >= jump) & (F.abs(factor - whole) < F.least(whole * tolerance, F.lit(0.25)))
    return rows.where(F.col("prev_close").isNotNull() & hit).select(
        "symbol", "date", "prev_date", "prev_close", "close", ratio.alias("ratio"),
        whole.cast("int").alias("factor"))


def share_splits(bars: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """De-duplicated bars with ``split``: what the prices before each bar must be multiplied by, null where no split lies.

    A split lies between two closes above 0 that follow one another if the
    greater is close to ``k`` times the smaller, ``k`` being a whole number from 2 on.
    """
    close = F.when(nan_to_null(F.col("close")) > 0, F.col("close"))
    before = F.last(close, ignorenulls=True).over(Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, -1))
    ratio = F.greatest(close, "_before") / F.least(close, "_before")
    times = F.floor(ratio + 0.5)
    split = F.when(F.col("_before").isNotNull() & close.isNotNull() & (times >= 2) & (F.abs(ratio - times) <= tolerance * times),
                   F.when(close < F.col("_before"), 1 / times).otherwise(times.cast("double")))
    return bars.withColumn("_before", before).withColumn("split", split).drop("_before")


def split_adjusted(bars: DataFrame) -> DataFrame:
    """De-duplicated bars with prices and volumes rescaled to the shares of the latest bar.

    ``price_factor`` is what a bar's prices were multiplied by: the product of
    all later splits.  Rows and nulls stay; NaN counts as null.
    """
    later = Window.partitionBy("symbol").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    rows = share_splits(bars).withColumn("price_factor", F.coalesce(F.product("split").over(later), F.lit(1.0)))
    return rows.select("symbol", "date", *[(nan_to_null(F.col(c)) * F.col("price_factor")).alias(c) for c in ("open", "high", "low", "close")],
                       (F.col("volume") / F.col("price_factor")).alias("volume"), "price_factor")
