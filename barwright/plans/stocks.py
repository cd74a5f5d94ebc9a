"""Enrichment of stored stock files and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import enrich as en
from ..sources.tables import Tables
from .settings import DEFAULTS, RunSettings


def enrich_settings(settings: RunSettings) -> en.EnrichSettings:
    return en.EnrichSettings(settings.download_date, settings.transform_date, settings.provider_version)


def enriched(t: Tables, settings: RunSettings = DEFAULTS) -> DataFrame:
    return en.enrich_stock_files(t.store_files(), t.store_lines(), enrich_settings(settings))


def enrich_stock_files(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Every line of each well-formed stored stock file behind lineage and quality columns."""
    return enriched(Tables(spark, root), settings)


def completeness_score(spark: SparkSession, root: str) -> DataFrame:
    """Non-null OHLCV share and tier of each accepted stock file."""
    t = Tables(spark, root)
    return en.completeness_score(t.store_files(), t.store_lines())


def quality_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Accepted stock files per completeness tier."""
    t = Tables(spark, root)
    return en.quality_tiers(en.completeness_score(t.store_files(), t.store_lines()))


def preview_series(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """First lines of a few enriched files, at most two per source."""
    return en.preview_series(enriched(Tables(spark, root), settings))


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

def _num_sql(c: str) -> str:
    return f"(CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END)"


_ACCEPTED_SQL = """
SELECT f.file_path, f.header FROM store_files f
JOIN (SELECT file_path, count(*) AS n FROM store_lines GROUP BY ALL) c USING (file_path)
WHERE list_has_all(f.header, ['Date', 'Open', 'High', 'Low', 'Close', 'Volume']) AND c.n > 0
"""

_TYPED_SQL = f"""
SELECT l.file_path, l.line_no,
  CASE WHEN regexp_full_match(substr(l.cells[list_position(a.header, 'Date')], 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN TRY_CAST(substr(l.cells[list_position(a.header, 'Date')], 1, 10) AS DATE) END AS date,
""" + ",\n".join(f"  {_num_sql(f'l.cells[list_position(a.header, {chr(39)}{n}{chr(39)})]')} AS {f}"
                for f, n in (("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"),
                             ("adj_close", "Adj Close"), ("volume", "Volume"))) + f"""
FROM store_lines l JOIN ({_ACCEPTED_SQL}) a USING (file_path)
"""

ENRICH_STOCK_FILES_SQL = f"""
WITH t AS ({_TYPED_SQL}),
g AS (SELECT file_path, count(*) AS n, min(date) AS d0, max(date) AS d1, count(*) FILTER (date IS NULL) AS bad,
             count(open) + count(high) + count(low) + count(close) + count(volume) AS nn
      FROM t GROUP BY file_path),
s AS (SELECT file_path, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS dir FROM store_files)
SELECT t.file_path, t.line_no, regexp_replace(regexp_extract(t.file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol,
  CASE s.dir WHEN 'etf_list_data' THEN 'etf_list' WHEN 'etf_data' THEN 'etf_list' WHEN 'stock_data' THEN 'iwb_holdings'
    WHEN 'iwb_holdings_250529_data' THEN 'iwb_holdings_250529' ELSE s.dir END AS source,
  DATE '2027-01-04' AS download_date, DATE '2027-01-04' AS transform_date,
  CASE WHEN g.bad = 0 THEN g.d0 END AS data_start_date, CASE WHEN g.bad = 0 THEN g.d1 END AS data_end_date,
  g.n AS record_count, round(100.0 * g.nn / (5 * g.n), 2) AS data_quality_score, '0.2.61' AS provider_version,
  t.date, t.open, t.high, t.low, t.close, t.adj_close, t.volume
FROM t JOIN g USING (file_path) JOIN s USING (file_path)
"""

COMPLETENESS_SCORE_SQL = f"""
WITH g AS (SELECT file_path, count(*) AS lines,
                  100.0 * (count(open) + count(high) + count(low) + count(close) + count(volume)) / (5 * count(*)) AS raw
           FROM ({_TYPED_SQL}) GROUP BY file_path)
SELECT file_path, lines, round(raw, 2) AS score,
       CASE WHEN raw >= 95 THEN 'high' WHEN raw >= 80 THEN 'medium' ELSE 'low' END AS tier
FROM g
"""

QUALITY_TIERS_SQL = f"""
WITH c AS ({COMPLETENESS_SCORE_SQL}),
t AS (SELECT unnest(['high', 'medium', 'low']) AS tier),
n AS (SELECT tier, count(*) AS files FROM c GROUP BY tier),
a AS (SELECT count(*) AS total FROM c)
SELECT t.tier, coalesce(n.files, 0) AS files,
       CASE WHEN a.total > 0 THEN round(100.0 * coalesce(n.files, 0) / a.total, 1) END AS share
FROM t LEFT JOIN n USING (tier), a
"""

PREVIEW_SERIES_SQL = f"""
WITH e AS ({ENRICH_STOCK_FILES_SQL}),
f AS (SELECT DISTINCT file_path, source FROM e),
r AS (SELECT file_path, row_number() OVER (PARTITION BY source ORDER BY file_path) AS k FROM f),
p AS (SELECT file_path FROM r WHERE k <= 2 ORDER BY file_path LIMIT 3)
SELECT file_path, line_no, symbol, source, date, close FROM e WHERE file_path IN (SELECT file_path FROM p) AND line_no <= 3
"""
