"""Reports over the provider's bar table (``quotes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bars as ops
from ..operators import approx
from ..sources.tables import Tables


def _quotes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).quotes()


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and trading date, the earliest delivered."""
    return ops.dedupe_bars(_quotes(spark, root))


def gate_series(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each raw provider series before cleaning."""
    return ops.gate_series(_quotes(spark, root))


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated series with short null runs filled from the next newer bar."""
    deduped = ops.dedupe_bars(_quotes(spark, root)).select("symbol", "date", *ops.VALUE_FIELDS)
    return ops.fill_gaps(deduped)


def drop_empty_bars(spark: SparkSession, root: str) -> DataFrame:
    """Filled bars without the rows whose five OHLCV values are all missing."""
    return ops.clean_bars(_quotes(spark, root))


def series_extent(spark: SparkSession, root: str) -> DataFrame:
    """Date extent, row count and span of every cleaned provider series."""
    return ops.series_extent(ops.clean_bars(_quotes(spark, root))).select(
        "symbol", "start_date", "end_date", "rows", "span_days", "span_years")


def coverage_score(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each cleaned series against its estimated trading days, 0-1."""
    return ops.coverage_score(ops.series_extent(ops.clean_bars(_quotes(spark, root))))


def newest_first(spark: SparkSession, root: str) -> DataFrame:
    """Position of each de-duplicated bar in its series, newest first."""
    deduped = ops.dedupe_bars(_quotes(spark, root))
    return ops.newest_first(deduped).select("symbol", "date", "rn", "close")


def restatement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Bars re-delivered with a changed close or adjusted close."""
    return ops.restatement_audit(_quotes(spark, root))


def late_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bars with a delivery more than 30 days after their first one."""
    return ops.late_corrections(_quotes(spark, root))


def approx_close_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate close quartiles per symbol over de-duplicated bars."""
    return approx.close_quantiles(ops.dedupe_bars(_quotes(spark, root)))


def approx_volume_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Bars, approximate distinct symbols and median volume per calendar year."""
    return approx.volume_by_year(ops.dedupe_bars(_quotes(spark, root)))


def split_adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every series rescaled across its share splits, so that charts and returns over all of it make sense."""
    return ops.split_adjusted(ops.dedupe_bars(_quotes(spark, root)))


def share_splits(spark: SparkSession, root: str) -> DataFrame:
    """The splits found: symbol, first day on the new shares, and what earlier prices are multiplied by."""
    found = ops.share_splits(ops.dedupe_bars(_quotes(spark, root)))
    return found.where(F.col("split").isNotNull()).select("symbol", "date", F.col("split").alias("factor"))


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

DEDUPE_BARS_SQL = """
WITH r AS (
  SELECT *, CAST(bar_time AS DATE) AS date,
         row_number() OVER (PARTITION BY symbol, CAST(bar_time AS DATE) ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY symbol, CAST(bar_time AS DATE)) AS n
  FROM quotes)
SELECT symbol, date, open, high, low, close, adj_close, volume, seq, n - 1 AS dropped
FROM r WHERE rn = 1
"""

GATE_SERIES_SQL = """
WITH g AS (
  SELECT symbol, count(*) AS raw_rows,
         count(CASE WHEN NOT isnan(open) THEN 1 END) AS o,
         count(CASE WHEN NOT isnan(high) THEN 1 END) AS h,
         count(CASE WHEN NOT isnan(low) THEN 1 END) AS l,
         count(CASE WHEN NOT isnan(close) THEN 1 END) AS c,
         count(volume) AS v
  FROM quotes GROUP BY symbol),
n AS (
  SELECT *, list_filter([CASE WHEN o = 0 THEN 'open' END, CASE WHEN h = 0 THEN 'high' END,
                         CASE WHEN l = 0 THEN 'low' END, CASE WHEN c = 0 THEN 'close' END,
                         CASE WHEN v = 0 THEN 'volume' END], lambda x: x IS NOT NULL) AS null_columns
  FROM g)
SELECT symbol, raw_rows,
       raw_rows >= 10 AND len(null_columns) = 0 AS accepted,
       CASE WHEN raw_rows < 10 THEN 'too_few_rows'
            WHEN len(null_columns) > 0 THEN 'all_null_column' END AS reason,
       null_columns
FROM n
"""

FILL_GAPS_SQL = f"""
WITH d AS ({DEDUPE_BARS_SQL}),
z AS (
  SELECT symbol, date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         volume
  FROM d)
SELECT symbol, date,
  last_value(open IGNORE NULLS) OVER w AS open,
  last_value(high IGNORE NULLS) OVER w AS high,
  last_value(low IGNORE NULLS) OVER w AS low,
  last_value(close IGNORE NULLS) OVER w AS close,
  last_value(adj_close IGNORE NULLS) OVER w AS adj_close,
  last_value(volume IGNORE NULLS) OVER w AS volume
FROM z
WINDOW w AS (PARTITION BY symbol ORDER BY date DESC ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

DROP_EMPTY_BARS_SQL = f"""
SELECT * FROM ({FILL_GAPS_SQL})
WHERE NOT (open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL AND volume IS NULL)
"""

SERIES_EXTENT_SQL = f"""
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS rows,
       CAST(max(date) - min(date) AS INTEGER) AS span_days,
       (max(date) - min(date)) / 365.25 AS span_years
FROM ({DROP_EMPTY_BARS_SQL}) GROUP BY symbol
"""

COVERAGE_SCORE_SQL = f"""
SELECT symbol, rows,
       round(least(1.0, rows / greatest(1.0, 0.7 * (span_days + 1))), 4) AS coverage
FROM ({SERIES_EXTENT_SQL})
"""

NEWEST_FIRST_SQL = f"""
SELECT symbol, date, CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rn, close
FROM ({DEDUPE_BARS_SQL})
"""

RESTATEMENT_AUDIT_SQL = """
WITH q AS (
  SELECT symbol, CAST(bar_time AS DATE) AS date, seq,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close
  FROM quotes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY seq) AS f,
            row_number() OVER (PARTITION BY symbol, date ORDER BY seq DESC) AS l
  FROM q),
g AS (
  SELECT symbol, date, count(DISTINCT seq) AS deliveries,
         count(DISTINCT coalesce(CAST(close AS VARCHAR), 'null')) > 1
           OR count(DISTINCT coalesce(CAST(adj_close AS VARCHAR), 'null')) > 1 AS changed,
         max(CASE WHEN f = 1 THEN close END) AS first_close,
         max(CASE WHEN l = 1 THEN close END) AS last_close,
         max(CASE WHEN f = 1 THEN adj_close END) AS first_adj_close,
         max(CASE WHEN l = 1 THEN adj_close END) AS last_adj_close
  FROM r GROUP BY symbol, date)
SELECT symbol, date, deliveries, first_close, last_close, first_adj_close, last_adj_close,
       CASE WHEN first_close <> 0 THEN last_close / first_close - 1 END AS close_change
FROM g WHERE deliveries >= 2 AND changed
"""

LATE_CORRECTIONS_SQL = """
WITH g AS (
  SELECT symbol, CAST(bar_time AS DATE) AS date, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at, count(DISTINCT seq) AS deliveries
  FROM quotes GROUP BY ALL)
SELECT symbol, date, first_fetched_at, last_fetched_at,
       CAST(floor(epoch(last_fetched_at - first_fetched_at) / 86400) AS INTEGER) AS lag_days, deliveries
FROM g WHERE floor(epoch(last_fetched_at - first_fetched_at) / 86400) > 30
"""


def trading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Missing weekdays inside each cleaned provider series."""
    return ops.trading_gaps(ops.clean_bars(_quotes(spark, root)))


def split_candidates(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated bars whose unadjusted close jumps by a split-like factor."""
    return ops.split_candidates(ops.dedupe_bars(_quotes(spark, root)))


TRADING_GAPS_SQL = f"""
WITH b AS (SELECT symbol, date, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM ({DROP_EMPTY_BARS_SQL})),
g AS (SELECT symbol, date,
        CASE WHEN date - prev > 1 THEN len(list_filter(generate_series(prev + 1, date - 1, INTERVAL 1 DAY),
                                                        lambda d: dayofweek(d) BETWEEN 1 AND 5)) ELSE 0 END AS missing
      FROM b)
SELECT symbol, count(*) AS bars, min(date) AS start_date, max(date) AS end_date, sum(missing) AS missing_weekdays,
       count(*) FILTER (missing > 0) AS gaps, CAST(max(missing) AS INTEGER) AS longest_gap
FROM g GROUP BY symbol
"""

SPLIT_CANDIDATES_SQL = f"""
WITH p AS (SELECT symbol, date, close FROM ({DEDUPE_BARS_SQL}) WHERE close IS NOT NULL AND NOT isnan(close) AND close <> 0),
r AS (SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
      FROM p WINDOW w AS (PARTITION BY symbol ORDER BY date)),
f AS (SELECT *, close / prev_close AS ratio,
             CASE WHEN close / prev_close >= 1 THEN close / prev_close ELSE prev_close / close END AS factor
      FROM r WHERE prev_close IS NOT NULL)
SELECT symbol, date, prev_date, prev_close, close, ratio, CAST(round(factor, 0) AS INTEGER) AS factor
FROM f WHERE factor >= 1.8 AND abs(factor - round(factor, 0)) < least(round(factor, 0) * 0.05, 0.25)
"""

_SPLITS_SQL = f"""
SELECT *, CASE WHEN k >= 2 AND abs(r - k) <= 0.1 * k THEN CASE WHEN c < p THEN 1.0 / k ELSE k END END AS split
FROM (SELECT *, greatest(c, p) / least(c, p) AS r, floor(greatest(c, p) / least(c, p) + 0.5) AS k
      FROM (SELECT *, last_value(c IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
            FROM (SELECT *, CASE WHEN close > 0 AND NOT isnan(close) THEN close END AS c FROM ({DEDUPE_BARS_SQL}))))
"""

SHARE_SPLITS_SQL = f"SELECT symbol, date, split AS factor FROM ({_SPLITS_SQL}) WHERE c IS NOT NULL AND p IS NOT NULL AND split IS NOT NULL"

SPLIT_ADJUSTED_BARS_SQL = f"""
WITH f AS (SELECT *, coalesce(product(CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN split END)
                              OVER (PARTITION BY symbol ORDER BY date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1.0) AS price_factor
           FROM ({_SPLITS_SQL}))
SELECT symbol, date, {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END * price_factor AS {c}" for c in ("open", "high", "low", "close"))},
       volume / price_factor AS volume, price_factor
FROM f
"""
