"""Crypto dump jobs: name parsing, volume choice, standardisation and overview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import crypto as cr
from ..sources.tables import Tables
from .settings import DEFAULTS, RunSettings


def standardized(t: Tables, settings: RunSettings = DEFAULTS) -> DataFrame:
    return cr.standardize_crypto(t.crypto_files(), t.crypto_lines(), settings.crypto_download_date)


def parse_crypto_files(spark: SparkSession, root: str) -> DataFrame:
    """Exchange, pair and base symbol of each raw dump from its name."""
    return cr.parse_crypto_files(Tables(spark, root).crypto_files())


def pick_volume(spark: SparkSession, root: str) -> DataFrame:
    """The volume column each raw dump contributes."""
    return cr.pick_volume(Tables(spark, root).crypto_files())


def standardize_crypto(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Lines of accepted raw dumps in the standard crypto bar layout."""
    return standardized(Tables(spark, root), settings).select(*cr.STANDARD_COLUMNS)


def crypto_pair_overview(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Extent, bars, last close and staleness per exchange and pair."""
    return cr.crypto_pair_overview(standardized(Tables(spark, root), settings), settings.as_of)



def crypto_composite(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """One daily price per pair over all exchanges, and how far these lie apart."""
    t = Tables(spark, root)
    return cr.crypto_composite(t.crypto_files(), t.crypto_lines(), settings.crypto_download_date)


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

_NAME_SQL = "regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '')"
_DUMP_RE_SQL = "historical_price_data_daily_([^_]+)_([A-Z0-9]+)"

PARSE_CRYPTO_FILES_SQL = f"""
WITH n AS (SELECT file_path, {_NAME_SQL} AS name FROM crypto_files),
p AS (SELECT file_path, regexp_full_match(name, '{_DUMP_RE_SQL}') AS valid,
             regexp_extract(name, '^{_DUMP_RE_SQL}$', 1) AS ex, regexp_extract(name, '^{_DUMP_RE_SQL}$', 2) AS pair
      FROM n)
SELECT file_path, valid, CASE WHEN valid THEN ex END AS exchange, CASE WHEN valid THEN pair END AS trading_pair,
  CASE WHEN valid THEN CASE WHEN regexp_full_match(pair, '([A-Z0-9]+)(USD|EUR|GBP)T?')
       THEN regexp_extract(pair, '^([A-Z0-9]+)(USD|EUR|GBP)T?$', 1) ELSE pair END END AS symbol
FROM p
"""

PICK_VOLUME_SQL = """
WITH v AS (SELECT file_path, list_filter(header, lambda h: contains(lower(h), 'volume')) AS vols FROM crypto_files),
c AS (SELECT file_path, vols, coalesce(list_filter(vols, lambda h: contains(h, 'USD'))[1], vols[1]) AS chosen FROM v)
SELECT file_path, chosen, CAST(list_position(vols, chosen) AS INTEGER) AS position FROM c
"""

_DATE_SQL = """(CASE WHEN regexp_full_match(l.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
    THEN TRY_CAST(substr(l.date, 1, 10) AS DATE)
  WHEN regexp_full_match(l.date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(l.date, '%m/%d/%Y') AS DATE) END)"""

_TITLE_SQL = """array_to_string(list_transform(string_split(p.exchange, ''), lambda ch, i:
    CASE WHEN i = 1 OR NOT regexp_matches(substr(p.exchange, i - 1, 1), '^\\p{L}$') THEN upper(ch) ELSE lower(ch) END), '')"""

_STANDARD_LINES_SQL = f"""
WITH p AS (SELECT * FROM ({PARSE_CRYPTO_FILES_SQL}) JOIN ({PICK_VOLUME_SQL}) USING (file_path)),
bad AS (SELECT l.file_path, count(*) AS lines, count(*) FILTER (l.date IS NOT NULL AND {_DATE_SQL} IS NULL) AS bad
        FROM crypto_lines l GROUP BY l.file_path),
ok AS (SELECT p.*, {_TITLE_SQL} AS exch FROM p JOIN bad USING (file_path) WHERE p.valid AND bad.lines > 0 AND bad.bad = 0)
SELECT l.file_path, l.line_no, {_DATE_SQL} AS date, l.open, l.high, l.low, l.close,
  CAST(CASE ok.position WHEN 1 THEN l.volume_1 WHEN 2 THEN l.volume_2 END AS DOUBLE) AS volume,
  ok.symbol, ok.exch AS exchange, ok.trading_pair, ok.exch || ' Exchange' AS data_source,
  DATE '2025-04-05' AS download_date
FROM crypto_lines l JOIN ok USING (file_path)
"""

STANDARDIZE_CRYPTO_SQL = f"""
SELECT date, open, high, low, close, volume, symbol, exchange, trading_pair, data_source, download_date
FROM ({_STANDARD_LINES_SQL})
"""

CRYPTO_PAIR_OVERVIEW_SQL = f"""
WITH g AS (SELECT exchange, trading_pair, min(symbol) AS symbol, min(date) AS start_date, max(date) AS end_date,
                  count(*) AS bars, arg_max(close, date) AS last_close
           FROM ({_STANDARD_LINES_SQL}) GROUP BY ALL)
SELECT exchange, trading_pair, symbol, start_date, end_date, bars, last_close,
       CAST(DATE '2026-12-31' - end_date AS INTEGER) AS days_since_update,
       round(least(1.0, bars / (end_date - start_date + 1)), 4) AS coverage
FROM g
"""

# Volume columns become rows here, and the best-named one of each kind is picked by sorting.
CRYPTO_COMPOSITE_SQL = f"""
WITH v AS (SELECT file_path, unnest(vols) AS name, generate_subscripts(vols, 1) AS place
           FROM (SELECT file_path, list_filter(header, lambda h: contains(lower(h), 'volume')) AS vols FROM crypto_files)),
c AS (SELECT file_path, place, substr(name, 8) AS coin, trading_pair
      FROM v JOIN ({PARSE_CRYPTO_FILES_SQL}) USING (file_path) WHERE name LIKE 'Volume _%'),
b AS (SELECT file_path, place FROM c WHERE starts_with(trading_pair, coin)
      QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(coin) DESC, place) = 1),
q AS (SELECT file_path, place FROM c WHERE ends_with(trading_pair, coin)
      QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(coin) DESC, place) = 1),
r AS (SELECT s.trading_pair, s.date, s.exchange, s.close,
        CASE WHEN b.place = 1 THEN l.volume_1 WHEN b.place = 2 THEN l.volume_2 WHEN b.place IS NOT NULL THEN NULL
             WHEN q.place = 1 THEN l.volume_1 / s.close WHEN q.place = 2 THEN l.volume_2 / s.close END AS a
      FROM ({_STANDARD_LINES_SQL}) s JOIN crypto_lines l USING (file_path, line_no)
        LEFT JOIN b USING (file_path) LEFT JOIN q USING (file_path)
      WHERE s.date IS NOT NULL AND s.close > 0 AND NOT isnan(s.close)),
d AS (SELECT *, CASE WHEN a > 0 AND NOT isnan(a) THEN a END AS weight FROM r)
SELECT trading_pair, date, count(DISTINCT exchange) AS exchanges,
  coalesce(sum(close * weight) / sum(weight), avg(close)) AS price, sum(weight) AS amount,
  min(close) AS low_close, max(close) AS high_close, max(close) / min(close) - 1 AS spread
FROM d GROUP BY trading_pair, date
"""
