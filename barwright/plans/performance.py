"""Reports on prices over time: monthly bars, returns and risk, source indices, calendar gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import performance as ops
from ..operators.bars import VALUE_FIELDS, clean_bars, dedupe_bars
from ..operators.universe import valid_universe
from ..sources.tables import Tables
from .bars import DEDUPE_BARS_SQL, DROP_EMPTY_BARS_SQL
from .universe import BUILD_UNIVERSE_SQL, universe


def _daily(t: Tables) -> DataFrame:
    return dedupe_bars(t.quotes()).select("symbol", "date", *VALUE_FIELDS)


def monthly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per symbol and calendar month."""
    return ops.monthly_bars(_daily(Tables(spark, root)))


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, one- and five-year return, volatility and deepest loss from a peak."""
    return ops.performance_summary(ops.daily_prices(_daily(Tables(spark, root))))


def source_index(spark: SparkSession, root: str) -> DataFrame:
    """A daily equal-weighted index of the valid symbols of each source."""
    t = Tables(spark, root)
    return ops.source_index(ops.daily_prices(_daily(t)), valid_universe(universe(t)).select("source_name", "symbol"))


def trading_gaps_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per cleaned series, the trading days of its exchange without a bar."""
    t = Tables(spark, root)
    return ops.gaps_by_calendar(clean_bars(t.quotes()), t.profiles(), t.trading_days())


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

MONTHLY_BARS_SQL = f"""
WITH d AS (
  SELECT symbol, date, volume, nullif(open, 'NaN'::DOUBLE) AS open, nullif(high, 'NaN'::DOUBLE) AS high,
    nullif(low, 'NaN'::DOUBLE) AS low, nullif(close, 'NaN'::DOUBLE) AS close, nullif(adj_close, 'NaN'::DOUBLE) AS adj_close
  FROM ({DEDUPE_BARS_SQL}))
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month,
  first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
  last(adj_close ORDER BY date) FILTER (adj_close IS NOT NULL) AS adj_close,
  CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
FROM d WHERE coalesce(open, high, low, close, volume) IS NOT NULL
GROUP BY symbol, month
"""

_PRICES_SQL = f"""
SELECT *, price / lag(price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
FROM (
  SELECT symbol, date, CASE WHEN adjusted THEN 'adj_close' ELSE 'close' END AS basis,
    CASE WHEN adjusted THEN adj_close ELSE close END AS price
  FROM (SELECT *, bool_or(coalesce(adj_close > 0 AND NOT isnan(adj_close), false)) OVER (PARTITION BY symbol) AS adjusted
        FROM ({DEDUPE_BARS_SQL})))
WHERE price > 0 AND NOT isnan(price)
"""

PERFORMANCE_SUMMARY_SQL = f"""
WITH p AS ({_PRICES_SQL}),
l AS (SELECT symbol, any_value(basis) AS basis, max(date) AS last_date, arg_max(price, date) AS last_price,
             CASE WHEN count(ret) > 1 THEN stddev_samp(ret) * sqrt(252) END AS volatility
      FROM p GROUP BY symbol),
f AS (SELECT symbol, min(price / peak - 1) AS max_drawdown
      FROM (SELECT *, max(price) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM p) GROUP BY symbol)
SELECT l.symbol, basis, last_date, last_price,
  last_price / (SELECT arg_max(price, date) FROM p WHERE p.symbol = l.symbol AND date <= last_date - INTERVAL 1 YEAR) - 1 AS return_1y,
  last_price / (SELECT arg_max(price, date) FROM p WHERE p.symbol = l.symbol AND date <= last_date - INTERVAL 5 YEAR) - 1 AS return_5y,
  volatility, max_drawdown
FROM l JOIN f USING (symbol)
"""

SOURCE_INDEX_SQL = f"""
WITH m AS (
  SELECT source_name, date, count(*) AS members, avg(ret) AS mean_return
  FROM ({_PRICES_SQL}) JOIN (SELECT source_name, symbol FROM ({BUILD_UNIVERSE_SQL}) WHERE status = 'valid') USING (symbol)
  WHERE ret IS NOT NULL GROUP BY source_name, date)
SELECT source_name, date, members, mean_return,
  100 * exp(sum(ln(1 + mean_return)) OVER (PARTITION BY source_name ORDER BY date)) AS index_level
FROM m
"""

# Days are listed one by one here, and runs found by the calendar's numbering.
TRADING_GAPS_BY_CALENDAR_SQL = f"""
WITH b AS (SELECT symbol, date FROM ({DROP_EMPTY_BARS_SQL})),
x AS (SELECT symbol, exchange FROM profiles WHERE exchange IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, exchange) = 1),
s AS (SELECT symbol, min(date) AS start_date, max(date) AS end_date FROM b GROUP BY symbol),
c AS (SELECT exchange, trade_date, row_number() OVER (PARTITION BY exchange ORDER BY trade_date) AS day
      FROM (SELECT DISTINCT * FROM trading_days)),
r AS (SELECT exchange, min(trade_date) AS d0, max(trade_date) AS d1 FROM c GROUP BY exchange),
e AS (SELECT s.symbol, c.day, b.date IS NULL AS missing
      FROM s JOIN x USING (symbol) JOIN c ON c.exchange = x.exchange AND c.trade_date BETWEEN start_date AND end_date
      LEFT JOIN b ON b.symbol = s.symbol AND b.date = c.trade_date),
n AS (SELECT symbol, count(*) AS expected, count(*) FILTER (missing) AS missing FROM e GROUP BY symbol),
g AS (SELECT symbol, count(*) AS gaps, max(days) AS longest FROM (
        SELECT symbol, count(*) AS days FROM (
          SELECT symbol, day - row_number() OVER (PARTITION BY symbol ORDER BY day) AS run FROM e WHERE missing)
        GROUP BY symbol, run) GROUP BY symbol),
o AS (SELECT b.symbol, count(*) AS off FROM b JOIN x USING (symbol) JOIN r USING (exchange)
      WHERE b.date BETWEEN d0 AND d1
        AND NOT EXISTS (SELECT 1 FROM c WHERE c.exchange = x.exchange AND c.trade_date = b.date) GROUP BY b.symbol)
SELECT s.symbol, x.exchange, start_date, end_date,
  CASE WHEN r.d0 IS NOT NULL THEN coalesce(expected, 0) END AS expected_days,
  CASE WHEN r.d0 IS NOT NULL THEN coalesce(n.missing, 0) END AS missing_days,
  CASE WHEN r.d0 IS NOT NULL THEN coalesce(gaps, 0) END AS gaps,
  CASE WHEN r.d0 IS NOT NULL THEN coalesce(longest, 0) END AS longest_gap,
  CASE WHEN r.d0 IS NOT NULL THEN coalesce(off, 0) END AS off_calendar_bars,
  (expected - n.missing) / expected AS coverage
FROM s LEFT JOIN x USING (symbol) LEFT JOIN r USING (exchange) LEFT JOIN n USING (symbol)
  LEFT JOIN g USING (symbol) LEFT JOIN o USING (symbol)
"""
