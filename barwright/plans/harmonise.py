"""Harmonisation: stock and crypto bars in one table, and the transform summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crypto as cr
from ..operators import enrich as en
from ..operators import unify as un
from ..operators.storefiles import catalog_price_files, detect_asset_type
from ..schemas import CANONICAL_COLUMNS, CANONICAL_TYPES
from ..sources.tables import Tables
from .crypto import standardized
from .settings import DEFAULTS, RunSettings
from .stocks import enriched
from . import crypto as crypto_sql
from . import review as review_sql
from . import stocks as stocks_sql


def unified(t: Tables, settings: RunSettings = DEFAULTS) -> DataFrame:
    return un.unify_assets(enriched(t, settings), standardized(t, settings))


def unify_assets(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Enriched stock bars and standardised crypto bars in one 20-column table."""
    return unified(Tables(spark, root), settings)


def unify_price_files(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS,
                      asset_type: str | None = None) -> DataFrame:
    """Stored price files of any layout and the crypto dumps in one table,
    numbered newest first within each file.  ``asset_type`` overrules the type
    detected for stored files."""
    t = Tables(spark, root)
    types = detect_asset_type(t.store_files(), t.store_lines(), t.crypto_files(), asset_type)
    parsed = un.parse_stored_lines(t.store_files(), t.store_lines(), types)
    return un.unify_price_files(parsed, standardized(t, settings))


def transform_summary(spark: SparkSession, root: str) -> DataFrame:
    """Files succeeded and failed in enrichment and standardisation, by
    source, per asset type and overall, with the failed file names."""
    t = Tables(spark, root)
    ok_stock = en.accepted_stock_files(t.store_files(), t.store_lines()).select("file_path").withColumn("_ok", F.lit(True))
    stock = (catalog_price_files(t.store_files()).select("file_path", "source")
             .join(ok_stock, "file_path", "left").withColumn("asset_type", F.lit("stock")))
    verdicts = cr.crypto_file_verdicts(t.crypto_files(), t.crypto_lines())
    crypto = verdicts.select("file_path", cr.crypto_source(F.col("file_path")).alias("source"),
                             F.when(F.col("reason").isNull(), F.lit(True)).alias("_ok"),
                             F.lit("crypto").alias("asset_type"))
    files = stock.unionByName(crypto).withColumn("_ok", F.coalesce("_ok", F.lit(False)))
    failed_name = F.when(~F.col("_ok"), F.regexp_extract("file_path", r"([^/]*)$", 1))
    out = (files.rollup("asset_type", "source")
           .agg(F.count(F.lit(1)).alias("total"), F.count_if("_ok").alias("succeeded"),
                F.array_sort(F.collect_list(failed_name)).alias("failed_files"),
                F.grouping_id().alias("_g")))
    return out.select(
        "asset_type", "source", F.col("total").cast("bigint").alias("total"),
        F.col("succeeded").cast("bigint").alias("succeeded"),
        (F.col("total") - F.col("succeeded")).cast("bigint").alias("failed"),
        F.round(F.lit(100.0) * F.col("succeeded") / F.col("total"), 1).alias("success_rate"),
        "failed_files")


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

UNIFY_ASSETS_SQL = f"""
SELECT file_path, line_no, date, open, high, low, close, volume, symbol, 'stock' AS asset_type, source AS data_source,
  download_date, adj_close, source, transform_date, data_start_date, data_end_date, record_count, data_quality_score,
  provider_version, CAST(NULL AS VARCHAR) AS exchange, CAST(NULL AS VARCHAR) AS trading_pair
FROM ({stocks_sql.ENRICH_STOCK_FILES_SQL})
UNION ALL
SELECT file_path, line_no, date, open, high, low, close, volume, symbol, 'crypto', data_source, download_date,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, exchange, trading_pair
FROM ({crypto_sql._STANDARD_LINES_SQL})
"""

TRANSFORM_SUMMARY_SQL = f"""
WITH st AS (
  SELECT c.file_path, 'stock' AS asset_type, c.source, c.file_path IN (SELECT file_path FROM ({stocks_sql._ACCEPTED_SQL})) AS ok
  FROM ({review_sql.CATALOG_PRICE_FILES_SQL}) c),
cr AS (
  SELECT file_path, 'crypto' AS asset_type, regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS source,
         file_path IN (SELECT DISTINCT file_path FROM ({crypto_sql._STANDARD_LINES_SQL})) AS ok
  FROM crypto_files),
a AS (SELECT * FROM st UNION ALL SELECT * FROM cr)
SELECT asset_type, source, count(*) AS total, count(*) FILTER (ok) AS succeeded, count(*) FILTER (NOT ok) AS failed,
  round(100.0 * count(*) FILTER (ok) / count(*), 1) AS success_rate,
  coalesce(list_sort(list(regexp_extract(file_path, '([^/]*)$', 1)) FILTER (NOT ok)), []) AS failed_files
FROM a GROUP BY ROLLUP (asset_type, source)
"""


def _cell_sql(name: str) -> str:
    text = f"l.cells[nullif(coalesce(list_position(h, '{name.replace('_', ' ')}'), 0), 0)]"
    if name == "date":
        text = f"CASE WHEN old THEN l.cells[1] ELSE {text} END"
    text = f"(CASE WHEN {text} NOT IN ('', 'NULL', 'nan', 'NaN') THEN {text} END)"
    kind = CANONICAL_TYPES[name]
    return text if kind == "string" else review_sql.date_sql(text) if kind == "date" else f"CAST({review_sql.num_sql(text)} AS {kind})"


UNIFY_PRICE_FILES_SQL = f"""
WITH f AS (SELECT file_path, list_transform(header, lambda x: lower(replace(x, '_', ' '))) AS h, coalesce(header[1] = 'Price', false) AS old
           FROM store_files),
p AS (SELECT l.file_path, l.line_no, t.asset_type AS kind, g.source AS folder,
        {", ".join(f"{_cell_sql(c)} AS {c}" for c in CANONICAL_COLUMNS if c != "asset_type")},
        CASE WHEN old THEN l.cells[1] ELSE l.cells[nullif(coalesce(list_position(h, 'date'), 0), 0)] END AS date_text
      FROM store_lines l JOIN f USING (file_path) JOIN ({review_sql.DETECT_ASSET_TYPE_SQL}) t USING (file_path)
        JOIN ({review_sql.CATALOG_PRICE_FILES_SQL}) g USING (file_path)
      WHERE NOT (old AND coalesce(l.cells[1] IN ('Ticker', 'Date'), false))),
bad AS (SELECT file_path FROM p WHERE date IS NULL AND date_text NOT IN ('', 'NULL', 'nan', 'NaN')),
r AS (
  SELECT file_path, line_no, date, open, high, low, close, volume,
    coalesce(symbol, regexp_extract(file_path, '([^/]+?)(\\.[^./]*)?$', 1)) AS symbol, kind AS asset_type,
    coalesce(data_source, source, folder) AS data_source, download_date,
    {", ".join(f"CASE WHEN kind <> 'crypto' THEN {c} END AS {c}" for c in un.STOCK_ONLY)},
    CASE WHEN kind = 'crypto' THEN exchange END AS exchange, CASE WHEN kind = 'crypto' THEN trading_pair END AS trading_pair
  FROM p WHERE file_path NOT IN (SELECT file_path FROM bad)
  UNION ALL
  SELECT file_path, line_no, date, open, high, low, close, volume, symbol, 'crypto', data_source, download_date,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, exchange, trading_pair
  FROM ({crypto_sql._STANDARD_LINES_SQL}))
SELECT file_path, line_no, row_number() OVER (PARTITION BY file_path ORDER BY date DESC NULLS LAST, line_no) AS position,
  {", ".join(CANONICAL_COLUMNS)}
FROM r
"""
