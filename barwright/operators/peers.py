"""Symbols whose daily returns move together.

Correlations of all pairs are products of the matrix of returns by symbol and
day with itself.  It is cut into blocks of symbols: one task multiplies two
blocks and passes on only the best few peers of each symbol, never the pairs.
The work grows with the square of the number of symbols, the days being fixed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved

#: Symbols per block; a task holds about ten matrices of this size squared.
BLOCK = 1_024
#: Correlations that agree to so many decimals are tied, so that rounding decides no order.
DECIMALS = 12


def daily_returns_between(bars: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``symbol``, ``date`` and ``return`` from the previous close above 0, for dates from ``start`` to ``end``."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    rows = bars.where((F.col("close") > 0) & ~F.isnan("close")).select("symbol", "date", (F.col("close") / before - 1).alias("return"))
    return rows.where(F.col("return").isNotNull() & F.col("date").between(F.lit(start), F.lit(end)))


def correlations(left: np.ndarray, right: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each row of ``left`` with each of ``right`` over the columns where neither is NaN, and their number.

    NaN with fewer than ``least`` such columns, or where a row holds equal values in all of them.
    """
    there = [(~np.isnan(m)).astype(np.float64) for m in (left, right)]
    # shifting a row changes no correlation, but keeps the sums exact enough
    x, y = (np.nan_to_num(m - np.nanmean(m, axis=1, keepdims=True)) for m in (left, right))
    common = there[0] @ there[1].T
    n = np.maximum(common, 1)
    sum_x, sum_y = x @ there[1].T, there[0] @ y.T
    square_x, square_y = (x * x) @ there[1].T, there[0] @ (y * y).T
    spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
    sure = (spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y)
    spread = np.sqrt(np.where(sure, spread_x * spread_y, 1))
    found = np.where(sure & (common >= least), (x @ y.T - sum_x * sum_y / n) / spread, np.nan)
    # where next to nothing is left of a sum of squares, values may be equal: look at them one by one
    for i, j in np.argwhere(~sure & (common >= least)):
        both = ~np.isnan(left[i]) & ~np.isnan(right[j])
        a, b = left[i][both], right[j][both]
        if np.ptp(a) > 0 and np.ptp(b) > 0:
            a, b = a - a.mean(), b - b.mean()
            found[i, j] = a @ b / np.sqrt((a @ a) * (b @ b))
    return np.clip(found, -1, 1), common.astype(np.int64)


def _best(symbols: np.ndarray, peers: np.ndarray, found: np.ndarray, common: np.ndarray, count: int) -> pa.Table:
    """The ``count`` best peers of each symbol; ``peers`` are in ascending order, and ties keep it."""
    order = np.argsort(-np.round(found, DECIMALS), axis=1, kind="stable")[:, :count]
    row = np.repeat(np.arange(len(symbols)), order.shape[1])
    column = order.ravel()
    usable = ~np.isnan(found[row, column])
    row, column = row[usable], column[usable]
    return pa.table({"symbol": pa.array(symbols[row], pa.string()), "peer": pa.array(peers[column], pa.string()),
                     "common_dates": pa.array(common[row, column], pa.int64()), "correlation": pa.array(found[row, column], pa.float64())})


def _meeting(count: int, least: int) -> Callable[[pa.Table], pa.Table]:
    def meet(rows: pa.Table) -> pa.Table:
        """Two blocks of symbols, or one with itself."""
        rows = rows.sort_by("symbol")
        symbols, block = np.array(rows.column("symbol").to_pylist(), dtype=object), rows.column("block").to_numpy()
        returns = rows.column("returns").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(symbols), -1)
        one = block == rows.column("first")[0].as_py()
        if one.all():
            found, common = correlations(returns, returns, least)
            np.fill_diagonal(found, np.nan)
            return _best(symbols, symbols, found, common, count)
        if not one.any():
            return _best(symbols[one], symbols[one], np.zeros((0, 0)), np.zeros((0, 0), dtype=np.int64), count)
        found, common = correlations(returns[one], returns[~one], least)
        return pa.concat_tables([_best(symbols[one], symbols[~one], found, common, count),
                                 _best(symbols[~one], symbols[one], found.T, common.T, count)])
    return meet


def closest_peers(returns: DataFrame, start: dt.date, end: dt.date, count: int = 5, least: int = 60, block: int = BLOCK) -> DataFrame:
    """The ``count`` other symbols whose returns correlate most with each symbol's own.

    ``returns`` are ``daily_returns_between`` the same dates.  Two symbols are
    comparable with at least ``least`` common dates on which neither's returns
    are all equal.  Ties take the lesser symbol.  Symbols without a comparable
    one have no row.
    """
    days = (end - start).days + 1
    by_day = F.map_from_entries(F.collect_list(F.struct(F.datediff("date", F.lit(start)), "return")))
    series = returns.groupBy("symbol").agg(by_day.alias("_by_day"), F.count("*").alias("_n"), F.min("return").alias("_low"),
                                           F.max("return").alias("_high")).where((F.col("_n") >= least) & (F.col("_low") < F.col("_high")))
    every_day = F.sequence(F.lit(0), F.lit(days - 1))
    series = saved(series.select("symbol", F.transform(every_day, lambda d: F.coalesce(F.col("_by_day")[d], F.lit(float("nan")))).alias("returns")))

    blocks = series.count() // block + 1
    dealt = series.withColumn("block", F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("symbol", "returns", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    best = dealt.groupBy("first", "second").applyInArrow(_meeting(count, least), "symbol string, peer string, common_dates long, correlation double")
    order = Window.partitionBy("symbol").orderBy(F.round("correlation", DECIMALS).desc(), "peer")
    return best.withColumn("position", F.row_number().over(order).cast("long")).where(F.col("position") <= count) \
        .select("symbol", "position", "peer", "common_dates", "correlation")
