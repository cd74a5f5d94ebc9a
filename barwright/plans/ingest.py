"""Ingest jobs over the provider table: pending symbols to canonical bars,
rejects, the run summary, universe health and failure recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import saved

from ..operators import extracts as ex
from ..operators import ingest as ing
from ..operators import universe as uni
from ..operators.bars import VALUE_FIELDS, dedupe_bars
from ..sources.tables import Tables
from .settings import DEFAULTS, RunSettings
from .universe import universe
from . import bars as bars_sql
from . import universe as universe_sql


def ingest_settings(settings: RunSettings) -> ing.IngestSettings:
    return ing.IngestSettings(settings.download_date, settings.transform_date, settings.provider_version)


def pending_with_listing(t: Tables, universe_df: DataFrame | None = None) -> DataFrame:
    """Pending (source, symbol) pairs with the source's listing path."""
    u = universe(t) if universe_df is None else universe_df
    pending = uni.pending_symbols(u, t.sources(), t.store_files())
    paths = t.sources().select("source_name", F.col("file_path").alias("listing_path"))
    return pending.join(F.broadcast(paths), "source_name")


def run_ingest(t: Tables, settings: RunSettings = DEFAULTS):
    """``(bars, rejects, pending, universe)`` of one ingest run.

    The universe (one row per listed symbol, but built from a scan of the whole
    bar table) is materialised once, so the reports that reuse it do not scan
    the bars again."""
    u = saved(universe(t))
    pending = pending_with_listing(t, u)
    bars, rejects = ing.ingest(t.quotes(), pending, ingest_settings(settings))
    return bars, rejects, pending, u


def ingest_prices(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Canonical bars of every pending valid universe symbol that passes the gates."""
    return run_ingest(Tables(spark, root), settings)[0]


def ingest_rejects(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Pending series the ingest refuses, with the first reason."""
    return run_ingest(Tables(spark, root), settings)[1]


def ingest_summary(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Per source and overall: universe, stored, processed, loaded, failed, rate."""
    t = Tables(spark, root)
    bars, _, pending, u = run_ingest(t, settings)
    succeeded = bars.select(F.col("data_source").alias("source_name"), "symbol").distinct()
    eligible = uni.eligible_sources(t.sources(), t.listing_files())
    return ing.ingest_summary(u, pending, succeeded, eligible).select(
        "source_name", "total", "already_stored", "processed", "succeeded", "failed", "stored", "success_rate")


def universe_health(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Per source: valid, active, stale, rejected at ingest and already stored symbols."""
    t = Tables(spark, root)
    u = saved(uni.universe_histories(t.sources(), t.listing_files(), t.listings(), uni.recency(t.quotes(), settings.as_of)))
    valid = uni.valid_universe(u)
    active = valid.where("has_recent_bar").join(uni.described_symbols(t.profiles()), "symbol", "left_semi")
    stale = uni.stale_series(u, settings.as_of)
    pending = pending_with_listing(t, u)
    _, rejects = ing.ingest(t.quotes(), pending, ingest_settings(settings))

    def per_source(df, name):
        return df.groupBy("source_name").agg(F.count(F.lit(1)).alias(name))

    counts = [
        per_source(valid, "valid"),
        per_source(active, "active"),
        per_source(stale, "stale"),
        per_source(rejects, "rejected"),
        per_source(valid.join(pending.select("source_name", "symbol"), ["source_name", "symbol"], "left_anti"), "stored"),
    ]
    out = u.select("source_name").distinct()
    for c in counts:
        out = out.join(c, "source_name", "left")
    names = ("valid", "active", "stale", "rejected", "stored")
    return out.select("source_name", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def recover_failed(spark: SparkSession, root: str, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Batched load of every provider series, with series the load refused
    filled in from the per-symbol fallback extract (their de-duplicated bars).

    One row per (symbol, date); ``origin`` is ``batch`` or ``fallback`` and
    ``reason`` why the batched load refused a fallback series.
    """
    t = Tables(spark, root)
    quotes = t.quotes()
    verdict, cleaned = ing.clean_pending_series(quotes, None, ingest_settings(settings))
    failed = verdict.where(F.col("reason").isNotNull()).select("symbol", "reason")
    loaded = cleaned.select("symbol", "date", *VALUE_FIELDS)
    fallback = dedupe_bars(quotes).select("symbol", "date", *VALUE_FIELDS)
    out = ex.recover_failed(loaded, failed, fallback)
    return out.join(failed, "symbol", "left").select("symbol", "date", *VALUE_FIELDS, "origin",
                                                     F.when(F.col("origin") == "fallback", F.col("reason")).alias("reason"))


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

_PENDING_SQL = f"""
SELECT p.source_name, p.symbol, s.file_path AS listing_path
FROM ({universe_sql.PENDING_SYMBOLS_SQL}) p JOIN sources s USING (source_name)
"""

_SERIES_SQL = f"""
WITH g AS ({bars_sql.GATE_SERIES_SQL}),
e AS ({bars_sql.DROP_EMPTY_BARS_SQL}),
x AS (SELECT symbol, min(date) AS d0, max(date) AS d1, count(*) AS n, bool_or(volume IS NULL) AS nv FROM e GROUP BY symbol)
SELECT g.symbol, g.raw_rows, coalesce(g.reason, CASE WHEN x.nv THEN 'null_volume' END) AS reason, x.d0, x.d1, x.n
FROM g LEFT JOIN x USING (symbol)
"""

INGEST_PRICES_SQL = f"""
WITH p AS ({_PENDING_SQL}), v AS ({_SERIES_SQL}), e AS ({bars_sql.DROP_EMPTY_BARS_SQL})
SELECT e.date, e.open, e.high, e.low, e.close, e.volume, e.symbol, 'stock' AS asset_type, p.source_name AS data_source,
  DATE '2027-01-04' AS download_date, e.adj_close, p.listing_path AS source, DATE '2027-01-04' AS transform_date,
  v.d0 AS data_start_date, v.d1 AS data_end_date, v.n AS record_count,
  round(least(1.0, v.n / greatest(1.0, 0.7 * (v.d1 - v.d0 + 1))), 4) AS data_quality_score,
  '0.2.61' AS provider_version, CAST(NULL AS VARCHAR) AS exchange, CAST(NULL AS VARCHAR) AS trading_pair
FROM e JOIN v USING (symbol) JOIN p USING (symbol)
WHERE v.reason IS NULL
"""

INGEST_REJECTS_SQL = f"""
SELECT p.source_name, p.symbol, v.reason, v.raw_rows
FROM ({_PENDING_SQL}) p JOIN ({_SERIES_SQL}) v USING (symbol) WHERE v.reason IS NOT NULL
"""

INGEST_SUMMARY_SQL = f"""
WITH u AS ({universe_sql.BUILD_UNIVERSE_SQL}),
t AS (SELECT source_name, count(*) AS total FROM u WHERE status = 'valid' GROUP BY ALL),
p AS (SELECT source_name, count(*) AS processed FROM ({_PENDING_SQL}) GROUP BY ALL),
ok AS (SELECT data_source AS source_name, count(DISTINCT symbol) AS succeeded FROM ({INGEST_PRICES_SQL}) GROUP BY ALL),
per AS (SELECT e.source_name, coalesce(total, 0) AS total, coalesce(processed, 0) AS processed, coalesce(succeeded, 0) AS succeeded
        FROM ({universe_sql._ELIGIBLE_SQL}) e LEFT JOIN t USING (source_name) LEFT JOIN p USING (source_name)
        LEFT JOIN ok USING (source_name)),
c AS (SELECT source_name, total, total - processed AS already_stored, processed, succeeded, processed - succeeded AS failed,
             total - processed + succeeded AS stored FROM per),
a AS (SELECT * FROM c UNION ALL
      SELECT NULL, sum(total), sum(already_stored), sum(processed), sum(succeeded), sum(failed), sum(stored) FROM c)
SELECT *, CASE WHEN total > 0 THEN round(100.0 * stored / total, 1) END AS success_rate FROM a
"""

UNIVERSE_HEALTH_SQL = f"""
WITH u AS ({universe_sql.BUILD_UNIVERSE_SQL}),
v AS (SELECT * FROM u WHERE status = 'valid'),
act AS (SELECT symbol FROM ({universe_sql.CHECK_ACTIVE_SQL}) WHERE active),
st AS (SELECT source_name, count(*) AS stale FROM ({universe_sql.STALE_SERIES_SQL}) GROUP BY ALL),
rj AS (SELECT source_name, count(*) AS rejected FROM ({INGEST_REJECTS_SQL}) GROUP BY ALL),
pd AS (SELECT source_name, symbol FROM ({universe_sql.PENDING_SYMBOLS_SQL})),
c AS (SELECT source_name, count(*) AS valid, count(*) FILTER (symbol IN (SELECT symbol FROM act)) AS active,
             count(*) FILTER ((source_name, symbol) NOT IN (SELECT (source_name, symbol) FROM pd)) AS stored
      FROM v GROUP BY ALL)
SELECT s.source_name, coalesce(valid, 0) AS valid, coalesce(active, 0) AS active, coalesce(stale, 0) AS stale,
       coalesce(rejected, 0) AS rejected, coalesce(stored, 0) AS stored
FROM (SELECT DISTINCT source_name FROM u) s LEFT JOIN c USING (source_name) LEFT JOIN st USING (source_name)
  LEFT JOIN rj USING (source_name)
"""
