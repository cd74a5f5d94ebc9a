"""Research on provider prices: bars as once known, chart indicators, a backtest, symbols that move together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import asof, indicators, momentum, peers
from ..operators.bars import PRICE_FIELDS, dedupe_bars, split_adjusted
from ..operators.universe import valid_universe
from ..sources.tables import Tables
from .bars import SPLIT_ADJUSTED_BARS_SQL
from .settings import DEFAULTS, RunSettings
from .universe import BUILD_UNIVERSE_SQL, universe


def _adjusted(t: Tables) -> DataFrame:
    return split_adjusted(dedupe_bars(t.quotes())).select("symbol", "date", "close")


def bar_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each provider bar, with the time in which it was the one known."""
    return asof.bar_versions(Tables(spark, root).quotes())


def bars_known_at(spark: SparkSession, root: str, time: dt.datetime) -> DataFrame:
    """Provider bars as they were known at ``time``, to repeat an analysis of that day."""
    return asof.known_at(bar_versions(spark, root), time)


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Moving averages, MACD, relative strength and Bollinger bands of every symbol and day."""
    return indicators.technical_indicators(_adjusted(Tables(spark, root)))


def momentum_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Monthly returns of holding the fifth of each source's symbols that rose most over the past year."""
    t = Tables(spark, root)
    return momentum.momentum_backtest(momentum.monthly_closes(_adjusted(t)), valid_universe(universe(t)).select("source_name", "symbol"))


def closest_peers(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """The five symbols whose daily returns moved most like each symbol's own in the reporting year."""
    start, end = dt.date(settings.as_of.year, 1, 1), settings.as_of
    return peers.closest_peers(peers.daily_returns_between(_adjusted(Tables(spark, root)), start, end), start, end)


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

BAR_VERSIONS_SQL = f"""
WITH q AS (SELECT DISTINCT symbol, CAST(bar_time AS DATE) AS date, seq, fetched_at, volume,
             {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in PRICE_FIELDS)} FROM quotes),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY fetched_at, seq)
              - row_number() OVER (PARTITION BY symbol, date, open, high, low, close, adj_close, volume ORDER BY fetched_at, seq) AS run FROM q),
v AS (SELECT symbol, date, open, high, low, close, adj_close, volume, count(*) AS deliveries, min(fetched_at) AS valid_from, min(seq) AS seq
      FROM n GROUP BY symbol, date, open, high, low, close, adj_close, volume, run)
SELECT symbol, date, row_number() OVER bar AS version, valid_from, lead(valid_from) OVER bar AS valid_to, deliveries,
  open, high, low, close, adj_close, volume
FROM v WINDOW bar AS (PARTITION BY symbol, date ORDER BY valid_from, seq)
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH u AS (
  SELECT source_name, symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS price
  FROM ({SPLIT_ADJUSTED_BARS_SQL}) JOIN (SELECT source_name, symbol FROM ({BUILD_UNIVERSE_SQL}) WHERE status = 'valid') USING (symbol)
  WHERE close > 0 GROUP BY ALL),
l AS (SELECT source_name, max(month) AS last_month FROM u GROUP BY source_name),
m AS (SELECT a.source_name, a.symbol, CAST(a.month + INTERVAL 1 MONTH AS DATE) AS month, a.price / b.price - 1 AS momentum,
        coalesce(n.price / a.price - 1, 0) AS ret
      FROM u a JOIN u b ON b.source_name = a.source_name AND b.symbol = a.symbol AND b.month = a.month - INTERVAL 12 MONTH
        LEFT JOIN u n ON n.source_name = a.source_name AND n.symbol = a.symbol AND n.month = a.month + INTERVAL 1 MONTH),
r AS (SELECT m.*, row_number() OVER (PARTITION BY source_name, month ORDER BY momentum DESC, symbol) AS place,
        (count(*) OVER (PARTITION BY source_name, month) + 4) // 5 AS fifth
      FROM m JOIN l USING (source_name) WHERE month <= last_month),
s AS (SELECT source_name, month, count(*) AS candidates, count(*) FILTER (place <= fifth) AS held,
        avg(ret) FILTER (place <= fifth) AS strategy_return, avg(ret) AS source_return
      FROM r GROUP BY source_name, month)
SELECT *, 100 * product(1 + strategy_return) OVER (PARTITION BY source_name ORDER BY month) AS strategy_level FROM s
"""

CLOSEST_PEERS_SQL = f"""
WITH r AS (
  SELECT * FROM (SELECT symbol, date, close / lag(close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS ret
                 FROM ({SPLIT_ADJUSTED_BARS_SQL}) WHERE close > 0)
  WHERE ret IS NOT NULL AND date BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'),
p AS (SELECT a.symbol, b.symbol AS peer, count(*) AS common_dates, corr(a.ret, b.ret) AS correlation
      FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY a.symbol, b.symbol
      HAVING count(*) >= 60 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret))
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 12) DESC, peer) AS position, peer, common_dates, correlation
FROM p QUALIFY position <= 5
"""

# Averages that depend on all earlier values are unrolled: 800 closes back, their weights are below the rounding of a double.
TECHNICAL_INDICATORS_SQL = f"""
WITH c AS (SELECT symbol, date, close, row_number() OVER s AS n, close - lag(close) OVER s AS change
           FROM ({SPLIT_ADJUSTED_BARS_SQL}) WHERE close > 0 WINDOW s AS (PARTITION BY symbol ORDER BY date)),
f AS (SELECT symbol, avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss FROM c WHERE n BETWEEN 2 AND 15 GROUP BY symbol),
e AS (SELECT a.symbol, a.n,
        sum(b.close * CASE WHEN b.n = 1 THEN 1 ELSE 2 / 13 END * pow(11 / 13, a.n - b.n))
          - sum(b.close * CASE WHEN b.n = 1 THEN 1 ELSE 2 / 27 END * pow(25 / 27, a.n - b.n)) AS macd,
        sum(greatest(b.change, 0) / 14 * pow(13 / 14, a.n - b.n)) FILTER (b.n > 15) AS gain,
        sum(greatest(-b.change, 0) / 14 * pow(13 / 14, a.n - b.n)) FILTER (b.n > 15) AS loss
      FROM c a JOIN c b ON a.symbol = b.symbol AND b.n BETWEEN a.n - 800 AND a.n GROUP BY a.symbol, a.n),
g AS (SELECT a.symbol, a.n, sum(b.macd * CASE WHEN b.n = 1 THEN 1 ELSE 0.2 END * pow(0.8::DOUBLE, a.n - b.n)) AS macd_signal
      FROM e a JOIN e b ON a.symbol = b.symbol AND b.n BETWEEN a.n - 300 AND a.n GROUP BY a.symbol, a.n),
w AS (SELECT c.*, macd, macd_signal, coalesce(e.gain, 0) + f.gain * pow(13 / 14, c.n - 15) AS gain,
        coalesce(e.loss, 0) + f.loss * pow(13 / 14, c.n - 15) AS loss
      FROM c JOIN e USING (symbol, n) JOIN g USING (symbol, n) LEFT JOIN f USING (symbol))
SELECT symbol, date, close,
  CASE WHEN n >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 49 PRECEDING) END AS sma_50,
  CASE WHEN n >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING) END AS sma_200,
  macd, macd_signal, CASE WHEN n >= 15 THEN CASE WHEN gain + loss > 0 THEN 100 * gain / (gain + loss) ELSE 50 END END AS rsi_14,
  CASE WHEN n >= 20 THEN avg(close) OVER band - 2 * stddev_pop(close) OVER band END AS band_low,
  CASE WHEN n >= 20 THEN avg(close) OVER band + 2 * stddev_pop(close) OVER band END AS band_high
FROM w WINDOW band AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
"""
