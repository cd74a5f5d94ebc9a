"""Reports on the bar store: its refresh, agreement between sources, and the symbol reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import store as ops
from ..operators.listings import read_listings
from ..sources.tables import Tables
from .bars import DEDUPE_BARS_SQL, DROP_EMPTY_BARS_SQL
from .settings import DEFAULTS, RunSettings
from .universe import BUILD_UNIVERSE_SQL, MERGED_ROWS_SQL, clean_sql, strip_sql, valid_sql


def refresh_store(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Every stored series with the provider's newer bars added."""
    t = Tables(spark, root)
    stored = t.stored_bars()
    return ops.refresh_store(stored, ops.fresh_bars(stored, t.quotes()), settings.download_date)


def repair_store(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """The whole bar store reconciled with the provider's bars."""
    t = Tables(spark, root)
    return ops.repair_store(t.stored_bars(), t.quotes(), settings.download_date)


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per pair of sources, shared symbols and whether their stored histories agree."""
    t = Tables(spark, root)
    return ops.source_overlap(t.sources(), t.listing_files(), t.listings(), t.stored_bars())


def security_master(spark: SparkSession, root: str) -> DataFrame:
    """One reference row per symbol known to a listing, the profiles or the provider's bars."""
    t = Tables(spark, root)
    return ops.security_master(read_listings(t.listing_files(), t.listings()), t.profiles(), t.quotes())


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

REFRESH_STORE_SQL = f"""
WITH l AS (SELECT data_source, symbol, max(date) AS last_date FROM stored_bars GROUP BY ALL),
f AS (SELECT l.data_source, b.*, bool_or(volume IS NULL) OVER (PARTITION BY l.data_source, b.symbol) AS refused
      FROM ({DROP_EMPTY_BARS_SQL}) b JOIN l ON b.symbol = l.symbol AND b.date > last_date),
a AS (SELECT data_source, symbol, date, open, high, low, close, adj_close, volume, download_date, false AS is_new FROM stored_bars
      UNION ALL
      SELECT data_source, symbol, date, open, high, low, close, adj_close, volume, DATE '2027-01-04', true FROM f WHERE NOT refused),
n AS (SELECT data_source, symbol, count(*) AS record_count, max(date) - min(date) AS span FROM a GROUP BY ALL)
SELECT a.*, record_count, round(least(1.0, record_count / greatest(1.0, CAST(0.7 AS DOUBLE) * (span + 1))), 4) AS data_quality_score
FROM a JOIN n USING (data_source, symbol)
"""

_PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")
_STORE_COLUMNS = (*_PRICE_COLUMNS, "volume")
_NO_NAN = ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in _PRICE_COLUMNS) + ", volume"
_REPAIRED = ", ".join(f"coalesce(n.{c}, s.{c}{' * basis' if c in _PRICE_COLUMNS[:4] else ''}) AS {c}" for c in _STORE_COLUMNS)
_CHANGED = " OR ".join(f"coalesce(abs({c} - old_{c}) > 1e-6, old_{c} IS NULL AND {c} IS NOT NULL)" for c in _STORE_COLUMNS)

REPAIR_STORE_SQL = f"""
WITH s AS (SELECT data_source, symbol, date, download_date, {_NO_NAN} FROM stored_bars),
e AS (SELECT data_source, symbol, min(date) AS d0, max(date) AS d1 FROM s GROUP BY ALL),
q AS (SELECT symbol, date, {_NO_NAN} FROM ({DEDUPE_BARS_SQL})),
n AS (SELECT data_source, q.* FROM q JOIN e ON q.symbol = e.symbol AND date BETWEEN d0 AND d1
      WHERE coalesce(open, high, low, close, volume) IS NOT NULL),
b AS (SELECT e.data_source, e.symbol, coalesce(m, 1.0) AS m FROM e LEFT JOIN
        (SELECT data_source, symbol, median(n.close / s.close) AS m FROM n JOIN s USING (data_source, symbol, date)
         WHERE n.close > 0 AND s.close > 0 GROUP BY ALL) USING (data_source, symbol)),
r AS (SELECT data_source, symbol, date, {_REPAIRED}, download_date, {", ".join(f"s.{c} AS old_{c}" for c in _STORE_COLUMNS)}
      FROM s FULL JOIN n USING (data_source, symbol, date)
      JOIN (SELECT data_source, symbol, CASE WHEN abs(m - 1) <= 0.001 THEN 1.0 ELSE m END AS basis FROM b) USING (data_source, symbol)
      WHERE download_date IS NOT NULL OR n.volume IS NOT NULL),
t AS (SELECT *, CASE WHEN download_date IS NULL THEN 'added' WHEN {_CHANGED} THEN 'corrected' ELSE 'kept' END AS status FROM r)
SELECT data_source, symbol, date, {", ".join(_STORE_COLUMNS)},
  CASE WHEN status = 'kept' THEN download_date ELSE DATE '2027-01-04' END AS download_date, status
FROM t
"""

SOURCE_OVERLAP_SQL = f"""
WITH u AS (SELECT source_name, symbol FROM ({BUILD_UNIVERSE_SQL}) WHERE status <> 'malformed'),
names AS (SELECT DISTINCT source_name FROM u),
pairs AS (SELECT a.source_name AS source_a, b.source_name AS source_b FROM names a JOIN names b ON a.source_name < b.source_name),
h AS (SELECT data_source, symbol, date, CASE WHEN NOT isnan(close) THEN close END AS close,
             min(date) OVER w AS d0, max(date) OVER w AS d1
      FROM stored_bars WINDOW w AS (PARTITION BY data_source, symbol)),
s AS (SELECT a.source_name AS source_a, b.source_name AS source_b, symbol
      FROM u a JOIN u b USING (symbol) WHERE a.source_name < b.source_name),
ext AS (SELECT DISTINCT data_source, symbol, d0, d1 FROM h),
v AS (SELECT s.source_a, s.source_b, s.symbol, greatest(x.d0, y.d0) AS d0, least(x.d1, y.d1) AS d1
      FROM s JOIN ext x ON x.data_source = source_a AND x.symbol = s.symbol
             JOIN ext y ON y.data_source = source_b AND y.symbol = s.symbol),
m AS (SELECT source_a, source_b, v.symbol, count(*) AS common,
        count(*) FILTER (x.close IS NOT NULL AND y.close IS NOT NULL) AS compared,
        count(*) FILTER (abs(x.close - y.close) > 1e-6 * greatest(abs(x.close), abs(y.close))) AS unequal
      FROM v JOIN h x ON x.data_source = source_a AND x.symbol = v.symbol
             JOIN h y ON y.data_source = source_b AND y.symbol = v.symbol AND y.date = x.date
      GROUP BY ALL),
t AS (SELECT source_a, source_b, v.symbol, count(*) AS inside
      FROM v JOIN h ON h.symbol = v.symbol AND h.data_source IN (source_a, source_b) AND h.date BETWEEN v.d0 AND v.d1
      GROUP BY ALL),
k AS (SELECT source_a, source_b, count(*) AS both_stored, count(*) FILTER (compared > 0 AND unequal = 0) AS agreeing,
        count(*) FILTER (unequal > 0) AS differing, sum(compared) AS compared_dates, sum(unequal) AS unequal_dates,
        sum(coalesce(inside, 0) - 2 * coalesce(common, 0)) AS one_sided_dates
      FROM v LEFT JOIN m USING (source_a, source_b, symbol) LEFT JOIN t USING (source_a, source_b, symbol) GROUP BY ALL)
SELECT source_a, source_b,
  (SELECT count(*) FROM s WHERE s.source_a = pairs.source_a AND s.source_b = pairs.source_b) AS shared,
  coalesce(both_stored, 0), coalesce(agreeing, 0), coalesce(differing, 0), CAST(coalesce(compared_dates, 0) AS BIGINT),
  CAST(coalesce(unequal_dates, 0) AS BIGINT), CAST(coalesce(one_sided_dates, 0) AS BIGINT)
FROM pairs LEFT JOIN k USING (source_a, source_b)
"""


def _newest_sql(value: str) -> str:
    return f"(SELECT {value} FROM profiles p WHERE p.symbol = k.symbol AND {value} IS NOT NULL ORDER BY fetched_at DESC, {value} DESC LIMIT 1)"


SECURITY_MASTER_SQL = f"""
WITH l AS (SELECT {clean_sql('symbol')} AS symbol, nullif({strip_sql('description')}, '') AS description,
                  rnk, source, line_no FROM ({MERGED_ROWS_SQL}) WHERE symbol IS NOT NULL),
q AS (SELECT symbol, min(CAST(bar_time AS DATE)) AS first_date, max(CAST(bar_time AS DATE)) AS last_date FROM quotes GROUP BY symbol),
k AS (SELECT symbol FROM l UNION SELECT symbol FROM profiles UNION SELECT symbol FROM quotes)
SELECT k.symbol,
  coalesce({_newest_sql("nullif(" + strip_sql('p.long_name') + ", '')")}, {_newest_sql("nullif(" + strip_sql('p.short_name') + ", '')")},
    (SELECT description FROM l WHERE l.symbol = k.symbol AND description IS NOT NULL ORDER BY rnk, source, line_no LIMIT 1)) AS name,
  {_newest_sql('p.exchange')} AS exchange, {_newest_sql('p.currency')} AS currency, {_newest_sql('p.market_cap')} AS market_cap,
  k.symbol IN (SELECT symbol FROM l) AS listed, k.symbol IN (SELECT symbol FROM profiles) AS profiled,
  q.symbol IS NOT NULL AS quoted, first_date, last_date
FROM k LEFT JOIN q USING (symbol) WHERE {valid_sql('k.symbol')}
"""
