"""Universe jobs: sources, listings, symbol validation and provider availability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx
from ..operators import listings as lst
from ..operators import symbols as sym
from ..operators import universe as uni
from ..operators import bars as bars_ops
from ..operators import extracts
from ..operators.bars import dedupe_bars
from ..functions.symbols import clean_symbol
from ..sources.tables import Tables
from .settings import DEFAULTS, RunSettings
from . import bars as bars_sql


def _t(spark, root) -> Tables:
    return Tables(spark, root)


def universe(t: Tables) -> DataFrame:
    return uni.build_universe(t.sources(), t.listing_files(), t.listings(), t.quotes())


# -- symbols -----------------------------------------------------------------

def clean_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Normalised symbol of every listing row."""
    return sym.clean_symbols(_t(spark, root).listings())


def validate_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed flag and reject reason of every cleaned listing symbol."""
    return sym.validate_symbols(_t(spark, root).listings())


def drop_blank_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed listing symbols without the blank ones, case kept."""
    return sym.drop_blank_symbols(_t(spark, root).listings())


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned symbols de-duplicated within each listing file."""
    return sym.distinct_symbols(_t(spark, root).listings())


def approx_distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct cleaned symbols per listing file and overall."""
    cleaned = (_t(spark, root).listings()
               .select("file_path", clean_symbol(F.col("symbol_text")).alias("symbol"))
               .where(F.col("symbol") != ""))
    return approx.distinct_by_group(cleaned, "file_path", "symbol")


# -- sources and listings -------------------------------------------------------

def discover_sources(spark: SparkSession, root: str) -> DataFrame:
    """Listing files that would define a download source."""
    return lst.discover_sources(_t(spark, root).listing_files())


def select_processing_sources(spark: SparkSession, root: str, mode: str = "all",
                              names: Sequence[str] = ()) -> DataFrame:
    """Which configured sources a run processes and which are ready."""
    t = _t(spark, root)
    return lst.select_processing_sources(t.sources(), t.listing_files(), mode, names)


def filter_listing(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows of every catalogued source that pass its value filter."""
    t = _t(spark, root)
    return lst.filter_listing(t.sources(), t.listing_files(), t.listings()).select(
        "source_name", "listing_id", "symbol_text")


def read_symbol_lists(spark: SparkSession, root: str) -> DataFrame:
    """Raw symbols of the enabled download sources."""
    t = _t(spark, root)
    return lst.read_symbol_lists(t.sources(), t.listing_files(), t.listings())


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the raw listing directory with symbol, description, exchange, source."""
    t = _t(spark, root)
    return lst.read_listings(t.listing_files(), t.listings()).select(
        "listing_id", "source", "line_no", "symbol", "description", "exchange")


def merge_listings(spark: SparkSession, root: str) -> DataFrame:
    """The listing directory merged to one row per symbol by source priority."""
    t = _t(spark, root)
    return lst.merge_listings(lst.read_listings(t.listing_files(), t.listings()))


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which symbols came, left or changed between the last merged listing and a new merge."""
    return lst.listing_changes(lst.last_merged(_t(spark, root).listings()), merge_listings(spark, root))


def symbol_provenance(spark: SparkSession, root: str) -> DataFrame:
    """The sources listing each symbol, in priority order."""
    t = _t(spark, root)
    return lst.symbol_provenance(lst.read_listings(t.listing_files(), t.listings()))


def profile_listing(spark: SparkSession, root: str) -> DataFrame:
    """Size, header, ticker column, exchanges and sample symbols of each listing file."""
    t = _t(spark, root)
    return lst.profile_listing(t.listing_files(), t.listings())


# -- universe and availability ---------------------------------------------------

def build_universe(spark: SparkSession, root: str) -> DataFrame:
    """Per enabled source, its validated symbols with their first bar date."""
    return universe(_t(spark, root))


def resolve_availability(spark: SparkSession, root: str) -> DataFrame:
    """First and last provider date of every well-formed listing symbol."""
    t = _t(spark, root)
    return uni.resolve_availability(t.listings(), t.quotes())


def check_active(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Which valid listing symbols the provider knows and still quotes."""
    t = _t(spark, root)
    return uni.check_active(t.listings(), t.profiles(), t.quotes(), settings.as_of)


def validation_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per source: raw rows, malformed, not found, valid and success rate."""
    t = _t(spark, root)
    return uni.validation_funnel(t.sources(), t.listing_files(), t.listings(), universe(t))


def history_depth(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Per source, first-date extremes and mean years of history of valid symbols."""
    return uni.history_depth(universe(_t(spark, root)), settings.as_of)


def pending_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Valid universe symbols that have no stored file yet."""
    t = _t(spark, root)
    return uni.pending_symbols(universe(t), t.sources(), t.store_files())


def stale_series(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Valid universe symbols whose history ended 30 or more days before as_of."""
    t = _t(spark, root)
    histories = uni.universe_histories(t.sources(), t.listing_files(), t.listings(), uni.symbol_availability(t.quotes()))
    return uni.stale_series(histories, settings.as_of)


def select_history(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Unadjusted provider bars of every valid universe symbol."""
    t = _t(spark, root)
    wanted = uni.valid_universe(universe(t)).select("symbol")
    return bars_ops.select_history(t.quotes(), wanted, start=start, end=end)


def pick_longer_history(spark: SparkSession, root: str, start="2000-01-01") -> DataFrame:
    """Per valid listing symbol, the ranged or the whole-history extract."""
    t = _t(spark, root)
    symbols = uni.resolve_availability(t.listings(), t.quotes()).select("symbol", "first_date")
    return extracts.pick_longer_history(dedupe_bars(t.quotes()), symbols, start)


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

# Python's str.isspace() set, spelled out because RE2's \s is ASCII-only.
_WS_SQL = r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SHAPE_SQL = r"[A-Z]{1,5}|[A-Z]{1,4}\.[A-Z]{1,2}|[A-Z]{1,5}-[A-Z]|[A-Z]{1,5}\^[A-Z]"


def strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"


def clean_sql(c: str) -> str:
    return (f"regexp_replace(regexp_replace(upper({strip_sql(c)}), '^(TICKER:|SYMBOL:)', ''), "
            f"'{_WS_SQL}+', '', 'g')")


def valid_sql(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '{_SHAPE_SQL}'), false)"


CLEAN_SYMBOLS_SQL = f"""
SELECT listing_id, symbol_text, {clean_sql('symbol_text')} AS symbol
FROM listings WHERE symbol_text IS NOT NULL
"""

VALIDATE_SYMBOLS_SQL = f"""
SELECT listing_id, symbol, {valid_sql('symbol')} AS is_valid,
  CASE WHEN {valid_sql('symbol')} THEN NULL
       WHEN symbol = '' THEN 'empty'
       WHEN regexp_full_match(symbol, '[0-9]+') THEN 'all_digits'
       WHEN NOT regexp_matches(symbol, '^[A-Z]') THEN 'bad_first_char'
       WHEN regexp_matches(symbol, '[^A-Z0-9.^-]') THEN 'bad_char'
       ELSE 'bad_shape' END AS reason
FROM ({CLEAN_SYMBOLS_SQL})
"""

DROP_BLANK_SYMBOLS_SQL = f"""
SELECT listing_id, {strip_sql('symbol_text')} AS symbol FROM listings
WHERE symbol_text IS NOT NULL AND {strip_sql('symbol_text')} <> ''
"""

DISTINCT_SYMBOLS_SQL = f"""
SELECT file_path, symbol, min(line_no) AS first_line, count(*) AS copies
FROM (SELECT file_path, line_no, {clean_sql('symbol_text')} AS symbol FROM listings WHERE symbol_text IS NOT NULL)
WHERE symbol <> '' GROUP BY file_path, symbol
"""

_CELL_SQL = """CASE filter_column WHEN 'Exchange' THEN l.exchange WHEN 'Sector' THEN l.sector
  WHEN 'GICS Sector' THEN l.sector WHEN 'Market Cap' THEN l.market_cap END"""
_PASSES_SQL = f"""(filter_column IS NULL OR filter_values IS NULL OR len(filter_values) = 0
  OR NOT list_contains(header, filter_column)
  OR coalesce(list_contains(filter_values, {_CELL_SQL}), false))"""

FILTER_LISTING_SQL = f"""
SELECT s.source_name, l.listing_id, l.symbol_text
FROM sources s JOIN listing_files f USING (file_path) JOIN listings l USING (file_path)
WHERE {_PASSES_SQL}
"""

READ_SYMBOL_LISTS_SQL = f"""
SELECT s.source_name, l.listing_id, l.line_no, l.symbol_text AS raw_symbol
FROM sources s JOIN listing_files f USING (file_path) JOIN listings l USING (file_path)
WHERE s.enabled AND f.header[1] = s.ticker_column AND {_PASSES_SQL}
"""

BUILD_UNIVERSE_SQL = f"""
WITH c AS (
  SELECT source_name, line_no, {clean_sql('raw_symbol')} AS symbol
  FROM ({READ_SYMBOL_LISTS_SQL}) WHERE raw_symbol IS NOT NULL),
u AS (SELECT source_name, symbol, min(line_no) AS first_line FROM c WHERE symbol <> '' GROUP BY ALL),
av AS (SELECT symbol, min(CAST(bar_time AS DATE)) AS first_date FROM quotes GROUP BY symbol)
SELECT u.source_name, u.symbol, u.first_line,
  CASE WHEN NOT {valid_sql('u.symbol')} THEN 'malformed'
       WHEN av.first_date IS NULL THEN 'not_found' ELSE 'valid' END AS status,
  CASE WHEN {valid_sql('u.symbol')} THEN av.first_date END AS first_date
FROM u LEFT JOIN av USING (symbol)
"""

_VALID_LISTED_SQL = f"""
SELECT DISTINCT symbol FROM (SELECT {clean_sql('symbol_text')} AS symbol FROM listings WHERE symbol_text IS NOT NULL)
WHERE {valid_sql('symbol')}
"""

RESOLVE_AVAILABILITY_SQL = f"""
WITH av AS (SELECT symbol, min(CAST(bar_time AS DATE)) AS first_date, max(CAST(bar_time AS DATE)) AS last_date
            FROM quotes GROUP BY symbol)
SELECT v.symbol, av.first_date IS NOT NULL AS found, av.first_date, av.last_date
FROM ({_VALID_LISTED_SQL}) v LEFT JOIN av USING (symbol)
"""

CHECK_ACTIVE_SQL = f"""
WITH info AS (
  SELECT DISTINCT symbol FROM profiles
  WHERE short_name IS NOT NULL OR long_name IS NOT NULL OR market_cap IS NOT NULL
     OR regular_market_price IS NOT NULL OR currency IS NOT NULL OR exchange IS NOT NULL),
d AS (SELECT DISTINCT CAST(bar_time AS DATE) AS date FROM quotes WHERE CAST(bar_time AS DATE) <= DATE '2026-12-31'
      ORDER BY date DESC LIMIT 5),
rec AS (SELECT DISTINCT symbol FROM quotes WHERE CAST(bar_time AS DATE) IN (SELECT date FROM d))
SELECT v.symbol, info.symbol IS NOT NULL AS has_info, rec.symbol IS NOT NULL AS has_recent_bar,
       info.symbol IS NOT NULL AND rec.symbol IS NOT NULL AS active
FROM ({_VALID_LISTED_SQL}) v LEFT JOIN info USING (symbol) LEFT JOIN rec USING (symbol)
"""

_ELIGIBLE_SQL = """
SELECT s.source_name FROM sources s JOIN listing_files f USING (file_path)
WHERE s.enabled AND f.header[1] = s.ticker_column
"""

VALIDATION_FUNNEL_SQL = f"""
WITH raw AS (SELECT source_name, count(*) AS raw_rows FROM ({READ_SYMBOL_LISTS_SQL}) GROUP BY ALL),
st AS (SELECT source_name, count(*) FILTER (status = 'malformed') AS malformed,
              count(*) FILTER (status = 'not_found') AS not_found, count(*) FILTER (status = 'valid') AS valid
       FROM ({BUILD_UNIVERSE_SQL}) GROUP BY ALL),
x AS (SELECT e.source_name, coalesce(raw_rows, 0) AS raw_rows, coalesce(malformed, 0) AS malformed,
             coalesce(not_found, 0) AS not_found, coalesce(valid, 0) AS valid
      FROM ({_ELIGIBLE_SQL}) e LEFT JOIN raw USING (source_name) LEFT JOIN st USING (source_name))
SELECT *, CASE WHEN raw_rows > 0 THEN round(100.0 * valid / raw_rows, 1) END AS success_rate FROM x
"""

HISTORY_DEPTH_SQL = f"""
SELECT source_name, count(*) AS symbols, min(first_date) AS earliest_first_date,
       max(first_date) AS latest_first_date, avg((DATE '2026-12-31' - first_date) / 365.25) AS mean_years
FROM ({BUILD_UNIVERSE_SQL}) WHERE status = 'valid' GROUP BY source_name
"""

PENDING_SYMBOLS_SQL = f"""
SELECT u.source_name, u.symbol, u.first_date
FROM ({BUILD_UNIVERSE_SQL}) u JOIN sources s USING (source_name)
WHERE u.status = 'valid'
  AND s.output_dir || '/' || u.symbol || '.csv' NOT IN (SELECT file_path FROM store_files)
"""

STALE_SERIES_SQL = f"""
WITH av AS (SELECT symbol, max(CAST(bar_time AS DATE)) AS last_date FROM quotes GROUP BY symbol)
SELECT u.source_name, u.symbol, av.last_date, CAST(DATE '2026-12-31' - av.last_date AS INTEGER) AS days_since
FROM ({BUILD_UNIVERSE_SQL}) u JOIN av USING (symbol)
WHERE u.status = 'valid' AND DATE '2026-12-31' - av.last_date >= 30
"""

SELECT_PROCESSING_SOURCES_SQL = """
SELECT s.source_name, coalesce(s.enabled, false) AS processed,
       coalesce(s.enabled, false) AND coalesce(f.header[1] = s.ticker_column, false) AS ready
FROM sources s LEFT JOIN listing_files f USING (file_path)
"""

DISCOVER_SOURCES_SQL = """
WITH x AS (
  SELECT file_path,
         replace(lower(regexp_extract(file_path, '([^/]*)\\.csv$', 1)), ' ', '_') AS source_name,
         CASE WHEN list_contains(header, 'ticker') THEN 'ticker' WHEN list_contains(header, 'symbol') THEN 'symbol'
              WHEN list_contains(header, 'Ticker') THEN 'Ticker' WHEN list_contains(header, 'Symbol') THEN 'Symbol'
              WHEN list_contains(header, 'TICKER') THEN 'TICKER' WHEN list_contains(header, 'SYMBOL') THEN 'SYMBOL' END
           AS ticker_column
  FROM listing_files WHERE file_path LIKE '%.csv')
SELECT file_path, source_name, ticker_column, 'output/' || source_name || '_data' AS output_dir
FROM x WHERE ticker_column IS NOT NULL
"""

READ_LISTINGS_SQL = """
WITH f AS (
  SELECT file_path, header, regexp_extract(file_path, '([^/]*)$', 1) AS name,
         regexp_extract(file_path, '([^/]*)\\.[^./]*$', 1) AS stem
  FROM listing_files
  WHERE regexp_full_match(file_path, 'data/symbol_lists/[^/]*\\.(csv|txt)')
    AND regexp_extract(file_path, '([^/]*)$', 1) <> 'unified_symbols.csv'),
g AS (
  SELECT *, CASE WHEN stem = 'IWB_holdings_250529' THEN 'IWB_holdings' ELSE stem END AS source,
         CASE WHEN name = 'IWB_holdings_250529.csv' THEN 'Ticker' ELSE 'Symbol' END AS scol,
         CASE WHEN name = 'IWB_holdings_250529.csv' THEN 'Name' WHEN name = 'etf_list.csv' THEN 'ETF Name'
              ELSE 'Description' END AS dcol
  FROM f)
SELECT l.listing_id, g.source, l.line_no,
  CASE WHEN g.header[1] = scol THEN l.symbol_text WHEN g.header[2] = scol THEN l.name_text END AS symbol,
  CASE WHEN g.header[1] = dcol THEN l.symbol_text WHEN g.header[2] = dcol THEN l.name_text END AS description,
  CASE WHEN list_contains(g.header, 'Exchange') THEN l.exchange END AS exchange
FROM listings l JOIN g USING (file_path)
"""

MERGED_ROWS_SQL = f"""
SELECT *, {strip_sql('symbol')} AS sym,
  coalesce(list_position(['NYSE', 'NASDAQ', 'AMEX', 'LSE', 'TSX', 'ETF_list', 'IWB_holdings'], source), 8) AS rnk
FROM ({READ_LISTINGS_SQL})
"""

MERGE_LISTINGS_SQL = f"""
WITH r AS (SELECT * FROM ({MERGED_ROWS_SQL}) WHERE sym IS NOT NULL AND sym <> ''),
d AS (SELECT sym, description, row_number() OVER (PARTITION BY sym ORDER BY rnk, source, line_no) AS k
      FROM r WHERE description IS NOT NULL),
e AS (SELECT sym, exchange, row_number() OVER (PARTITION BY sym ORDER BY rnk, source, line_no) AS k
      FROM r WHERE exchange IS NOT NULL),
s AS (SELECT sym, string_agg(source, ', ' ORDER BY rnk, source) AS sources
      FROM (SELECT DISTINCT sym, source, rnk FROM r) GROUP BY sym)
SELECT s.sym AS symbol, d.description, e.exchange, s.sources
FROM s LEFT JOIN d ON d.sym = s.sym AND d.k = 1 LEFT JOIN e ON e.sym = s.sym AND e.k = 1
"""

LISTING_CHANGES_SQL = f"""
WITH l AS (SELECT {strip_sql('symbol_text')} AS symbol, name_text, exchange, line_no FROM listings WHERE file_path = 'data/symbol_lists/unified_symbols.csv'),
b AS (SELECT symbol, arg_min(name_text, line_no) FILTER (name_text IS NOT NULL) AS description,
             arg_min(exchange, line_no) FILTER (exchange IS NOT NULL) AS exchange, true AS old FROM l WHERE symbol <> '' GROUP BY symbol),
a AS (SELECT *, true AS new FROM ({MERGE_LISTINGS_SQL}))
SELECT symbol, CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
       b.description AS old_description, b.exchange AS old_exchange, a.description AS new_description, a.exchange AS new_exchange
FROM b FULL JOIN a USING (symbol)
WHERE old IS NULL OR new IS NULL OR b.description IS DISTINCT FROM a.description OR b.exchange IS DISTINCT FROM a.exchange
"""

SYMBOL_PROVENANCE_SQL = f"""
SELECT sym AS symbol, string_agg(source, ', ' ORDER BY rnk, source) AS sources, CAST(count(*) AS INTEGER) AS source_count
FROM (SELECT DISTINCT sym, source, rnk FROM ({MERGED_ROWS_SQL}) WHERE sym IS NOT NULL AND sym <> '')
GROUP BY sym
"""

PICK_LONGER_HISTORY_SQL = f"""
WITH d AS ({bars_sql.DEDUPE_BARS_SQL}),
c AS (SELECT symbol, count(*) FILTER (date >= DATE '2000-01-01') AS n1, count(*) AS n2 FROM d GROUP BY symbol),
v AS (SELECT symbol, first_date FROM ({RESOLVE_AVAILABILITY_SQL})),
x AS (SELECT v.symbol, c.n1, c.n2,
             (c.n1 = 0 OR (c.n1 < 100 AND v.first_date IS NOT NULL)) AND c.n2 > c.n1 AS second
      FROM v JOIN c USING (symbol))
SELECT symbol, n1, n2, CASE WHEN second THEN 'second' ELSE 'first' END AS chosen,
       CASE WHEN second THEN n2 ELSE n1 END AS rows
FROM x WHERE n1 + n2 > 0
"""

SELECT_HISTORY_SQL = f"""
SELECT q.symbol, CAST(q.bar_time AS DATE) AS date, q.open, q.high, q.low, q.close, q.adj_close, q.volume, q.seq
FROM quotes q WHERE q.symbol IN (SELECT symbol FROM ({BUILD_UNIVERSE_SQL}) WHERE status = 'valid')
"""

PROFILE_LISTING_SQL = """
WITH c AS (SELECT file_path, count(*) AS rows FROM listings GROUP BY ALL),
e AS (SELECT file_path, map_from_entries(list({'k': exchange, 'v': n})) AS by_exchange
      FROM (SELECT file_path, exchange, count(*) AS n FROM listings WHERE exchange IS NOT NULL GROUP BY ALL)
      GROUP BY file_path),
s AS (SELECT file_path, list(symbol_text ORDER BY first_line, symbol_text)[1:10] AS sample
      FROM (SELECT file_path, symbol_text, min(line_no) AS first_line FROM listings
            WHERE symbol_text IS NOT NULL GROUP BY ALL)
      GROUP BY file_path)
SELECT f.file_path, coalesce(c.rows, 0) AS rows, CAST(len(f.header) AS INTEGER) AS columns,
  CASE WHEN list_contains(f.header, 'ticker') THEN 'ticker' WHEN list_contains(f.header, 'symbol') THEN 'symbol'
       WHEN list_contains(f.header, 'Ticker') THEN 'Ticker' WHEN list_contains(f.header, 'Symbol') THEN 'Symbol'
       WHEN list_contains(f.header, 'TICKER') THEN 'TICKER' WHEN list_contains(f.header, 'SYMBOL') THEN 'SYMBOL' END
    AS ticker_column,
  coalesce(e.by_exchange, MAP {}) AS by_exchange, coalesce(s.sample, []) AS sample
FROM listing_files f LEFT JOIN c USING (file_path) LEFT JOIN e USING (file_path) LEFT JOIN s USING (file_path)
"""
