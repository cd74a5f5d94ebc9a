"""Cross-checks between stored files and the provider's bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null
from ..operators.bars import dedupe_bars
from ..operators.storefiles import read_legacy_prices
from ..functions.text import file_name, strip_csv
from ..sources.tables import Tables
from . import bars as bars_sql
from . import review as review_sql

REL_TOLERANCE = 1e-6


def store_vs_provider(spark: SparkSession, root: str, tolerance: float = REL_TOLERANCE) -> DataFrame:
    """Per stored file: rows matching a provider bar of the same symbol and
    date, close agreements and differences, and provider dates inside the
    file's span that the file lacks.

    Both sides are keyed by (symbol, date): one shuffle join, no range join.
    The provider-only count joins the provider's (symbol, date) keys to the
    per-file extents on symbol (a de-duplicated series, bounded by its
    calendar), keeps those inside the span and subtracts the matched dates.
    """
    t = Tables(spark, root)
    stored = (read_legacy_prices(t.store_files(), t.store_lines())
              .where(F.col("date").isNotNull())
              .select("file_path", strip_csv(file_name(F.col("file_path"))).alias("symbol"), "date",
                      F.col("close").alias("s_close")))
    provider = dedupe_bars(t.quotes()).select("symbol", "date", nan_to_null(F.col("close")).alias("p_close"))
    pair = stored.join(provider.withColumn("_hit", F.lit(True)), ["symbol", "date"], "left")
    both = F.col("_hit") & F.col("s_close").isNotNull() & F.col("p_close").isNotNull()
    close_ok = F.abs(F.col("s_close") - F.col("p_close")) <= F.lit(tolerance) * F.greatest(
        F.abs("s_close"), F.abs("p_close"))
    per_file = pair.groupBy("file_path", "symbol").agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(F.col("_hit")).alias("matched"),
        F.count_if(both & close_ok).alias("equal_close"),
        F.count_if(both & ~close_ok).alias("differ_close"),
        F.count_distinct(F.when(F.col("_hit"), F.col("date"))).alias("_matched_dates"),
        F.min("date").alias("_first"), F.max("date").alias("_last"))
    # provider dates inside the file's span; those the file lacks are the ones
    # not among its matched dates (every matched date lies inside the span)
    spans = per_file.select("file_path", "symbol", "_first", "_last")
    in_span = (provider.select("symbol", "date").join(spans, "symbol")
               .where(F.col("date").between(F.col("_first"), F.col("_last")))
               .groupBy("file_path").agg(F.count(F.lit(1)).alias("_in_span")))
    return per_file.join(in_span, "file_path", "left").select(
        "file_path", *[F.col(c).cast("bigint").alias(c) for c in ("stored_rows", "matched", "equal_close", "differ_close")],
        (F.coalesce(F.col("_in_span"), F.lit(0)) - F.col("_matched_dates")).cast("bigint").alias("provider_only"))


# -- the same results stated in DuckDB SQL; tests/ compares them with the queries --

STORE_VS_PROVIDER_SQL = f"""
WITH st AS (
  SELECT file_path, regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS symbol, date,
         close AS s_close
  FROM ({review_sql.READ_LEGACY_PRICES_SQL}) WHERE date IS NOT NULL),
pv AS (SELECT symbol, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS p_close FROM ({bars_sql.DEDUPE_BARS_SQL})),
pr AS (SELECT st.*, pv.p_close, pv.date IS NOT NULL AS hit FROM st LEFT JOIN pv USING (symbol, date)),
g AS (
  SELECT file_path, symbol, count(*) AS stored_rows, count(*) FILTER (hit) AS matched,
    count(*) FILTER (hit AND s_close IS NOT NULL AND p_close IS NOT NULL
                     AND abs(s_close - p_close) <= 1e-6 * greatest(abs(s_close), abs(p_close))) AS equal_close,
    count(*) FILTER (hit AND s_close IS NOT NULL AND p_close IS NOT NULL
                     AND NOT abs(s_close - p_close) <= 1e-6 * greatest(abs(s_close), abs(p_close))) AS differ_close,
    min(date) AS d0, max(date) AS d1
  FROM pr GROUP BY file_path, symbol),
po AS (
  SELECT g.file_path, count(*) AS n FROM g JOIN pv ON pv.symbol = g.symbol AND pv.date BETWEEN g.d0 AND g.d1
  WHERE NOT EXISTS (SELECT 1 FROM st s WHERE s.file_path = g.file_path AND s.date = pv.date)
  GROUP BY g.file_path)
SELECT g.file_path, stored_rows, matched, equal_close, differ_close, coalesce(po.n, 0) AS provider_only
FROM g LEFT JOIN po USING (file_path)
"""
