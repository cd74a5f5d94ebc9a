"""Ingest: load the whole daily history of every pending universe symbol,
gate, de-duplicate, gap-fill and score it, and emit canonical bars.

Plan shape: raw bars are semi-joined to the pending symbols (small, so the
planner broadcasts them and pushes a runtime filter into the scan), gated by
a partial aggregate per symbol, de-duplicated by ``(symbol, date)`` and only
then windowed per symbol.  Per-series figures (extent, record count, null
volume) are window aggregates over the same symbol partitioning, so the
de-duplicated bars are exchanged once.  Cleaning depends only on the symbol,
so a symbol listed by several sources is cleaned once and fanned out last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.session import saved

from .bars import MAX_BROADCAST_SYMBOLS, OHLCV_FIELDS, VALUE_FIELDS, coverage_expr, daily_groups, fill_gaps, symbol_list


@dataclass(frozen=True)
class IngestSettings:
    """Lineage values stamped on ingested bars (never read from the clock)."""

    download_date: dt.date
    transform_date: dt.date
    provider_version: str
    min_rows: int = 10
    fill_limit: int = 3


def judged_days(quotes: DataFrame, symbols: DataFrame | None, settings: IngestSettings) -> DataFrame:
    """Gap-filled daily rows of the series of ``symbols`` (every symbol when None).

    Each carries its series' figures, ``raw_rows`` and ``reason`` (why the
    series is refused, or null), and ``kept``: whether it holds any value.
    """
    if symbols is None:
        groups = daily_groups(quotes)
    else:
        listed, n = symbol_list(symbols, materialise=False)
        if n <= MAX_BROADCAST_SYMBOLS:
            # a bounded list: filter the raw bars at the scan, before any shuffle
            groups = daily_groups(quotes.join(F.broadcast(listed), "symbol", "left_semi"))
        else:
            # an unbounded list: reduce raw bars by (symbol, date) first, then join
            # the reduced rows, whose count per symbol is bounded by the calendar
            groups = daily_groups(quotes).join(listed, "symbol", "left_semi")
    # Everything below runs on daily rows partitioned by symbol: the gate is a
    # window sum of the per-day partial counts, the fill an ordered window and
    # the series figures window aggregates over the rows that stay.
    w = Window.partitionBy("symbol")
    days = fill_gaps(groups.select("symbol", "date", *VALUE_FIELDS, "_n", *[f"_nn_{c}" for c in OHLCV_FIELDS]),
                     limit=settings.fill_limit)
    days = days.withColumns({"raw_rows": F.sum("_n").over(w),
                             **{f"_nn_{c}": F.sum(f"_nn_{c}").over(w) for c in OHLCV_FIELDS}})
    null_columns = F.filter(F.array(*[F.when(F.col(f"_nn_{c}") == 0, F.lit(c)) for c in OHLCV_FIELDS]),
                            lambda x: x.isNotNull())
    gate_reason = (F.when(F.col("raw_rows") < settings.min_rows, F.lit("too_few_rows"))
                   .when(F.size(null_columns) > 0, F.lit("all_null_column")))
    kept = F.coalesce(*[F.col(c).cast("double") for c in OHLCV_FIELDS]).isNotNull()
    days = days.withColumn("_gate", gate_reason).withColumn("_kept", kept).withColumns({
        "data_start_date": F.min(F.when(F.col("_kept"), F.col("date"))).over(w),
        "data_end_date": F.max(F.when(F.col("_kept"), F.col("date"))).over(w),
        "record_count": F.count(F.when(F.col("_kept"), F.lit(1))).over(w),
        "_null_volume": F.max((F.col("_kept") & F.col("volume").isNull()).cast("int")).over(w),
    })
    reason = F.coalesce(F.col("_gate"), F.when(F.col("_null_volume") == 1, F.lit("null_volume")))
    return days.select("symbol", "date", *VALUE_FIELDS, "data_start_date", "data_end_date", "record_count",
                       F.col("raw_rows").cast("bigint").alias("raw_rows"), reason.alias("reason"), F.col("_kept").alias("kept"))


def clean_pending_series(quotes: DataFrame, symbols: DataFrame | None, settings: IngestSettings):
    """``(verdict, bars)``: raw rows and the reason of refusal, if any, per symbol,
    and the cleaned bars of accepted symbols with their series' figures."""
    days = judged_days(quotes, symbols, settings)
    # the rows are already partitioned by symbol
    verdict = days.groupBy("symbol").agg(F.first("raw_rows").alias("raw_rows"), F.first("reason").alias("reason"))
    return verdict, days.where("kept AND reason IS NULL").drop("raw_rows", "reason", "kept")


def canonical_bars(bars: DataFrame, pending: DataFrame, settings: IngestSettings, *more: str) -> DataFrame:
    """Fan cleaned bars out to each pending (source, symbol) as canonical rows.

    ``pending`` holds ``source_name, symbol, listing_path``; ``more`` names
    further columns of ``bars`` to keep.
    """
    span = F.datediff("data_end_date", "data_start_date")
    rows = bars.join(pending.select("source_name", "symbol", "listing_path"), "symbol")
    return rows.select(
        "date", "open", "high", "low", "close", F.col("volume").cast("bigint").alias("volume"),
        "symbol", F.lit("stock").alias("asset_type"), F.col("source_name").alias("data_source"),
        F.lit(settings.download_date).alias("download_date"), "adj_close",
        F.col("listing_path").alias("source"), F.lit(settings.transform_date).alias("transform_date"),
        "data_start_date", "data_end_date", F.col("record_count").cast("bigint").alias("record_count"),
        coverage_expr(F.col("record_count"), span).alias("data_quality_score"),
        F.lit(settings.provider_version).alias("provider_version"),
        F.lit(None).cast("string").alias("exchange"), F.lit(None).cast("string").alias("trading_pair"), *more,
    )


def ingest(quotes: DataFrame, pending: DataFrame, settings: IngestSettings):
    """Run the ingest over ``pending`` (``source_name, symbol, listing_path``).

    Returns ``(bars, rejects)``: canonical bars of accepted series and one row
    per refused (source, symbol) with the first reason that applies.
    """
    # materialised once: the pending list feeds the bar filter, the fan-out and the rejects
    pending = saved(pending)
    verdict, cleaned = clean_pending_series(quotes, pending, settings)
    bars = canonical_bars(cleaned, pending, settings)
    rejects = (pending.select("source_name", "symbol")
               .join(verdict.where(F.col("reason").isNotNull()), "symbol")
               .select("source_name", "symbol", "reason", "raw_rows"))
    return bars, rejects


def ingest_once(quotes: DataFrame, pending: DataFrame, settings: IngestSettings):
    """As ``ingest``, for jobs that write both results: the raw bars are read,
    cleaned and judged once, into one stored table that both are taken from.
    A refused series is a single row in it, its newest day with the reason."""
    pending = saved(pending)
    days = judged_days(quotes, pending, settings).withColumn("_newest", F.max("date").over(Window.partitionBy("symbol")))
    rows = days.where(F.when(F.col("reason").isNull(), F.col("kept")).otherwise(F.col("date") == F.col("_newest")))
    rows = saved(canonical_bars(rows, pending, settings, "reason", "raw_rows"))
    return (rows.where("reason IS NULL").drop("reason", "raw_rows"),
            rows.where("reason IS NOT NULL").select(F.col("data_source").alias("source_name"), "symbol", "reason", "raw_rows"))


def ingest_summary(universe: DataFrame, pending: DataFrame, succeeded: DataFrame,
                   eligible: DataFrame) -> DataFrame:
    """Per source and overall: valid universe size, already stored, processed,
    loaded, failed, stored after the run and success rate."""
    valid = universe.where(F.col("status") == "valid").groupBy("source_name").agg(
        F.count(F.lit(1)).alias("total"))
    proc = pending.groupBy("source_name").agg(F.count(F.lit(1)).alias("processed"))
    ok = succeeded.select("source_name", "symbol").distinct().groupBy("source_name").agg(
        F.count(F.lit(1)).alias("succeeded"))
    per = (eligible.select("source_name").join(valid, "source_name", "left")
           .join(proc, "source_name", "left").join(ok, "source_name", "left")
           .select("source_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("total", "processed", "succeeded")]))
    per = per.withColumns({
        "already_stored": F.col("total") - F.col("processed"),
        "failed": F.col("processed") - F.col("succeeded"),
    }).withColumn("stored", F.col("already_stored") + F.col("succeeded"))
    counts = ("total", "already_stored", "processed", "succeeded", "failed", "stored")
    overall = per.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts]).select(
        F.lit(None).cast("string").alias("source_name"), *counts)
    out = per.select("source_name", *counts).unionByName(overall)
    rate = F.when(F.col("total") > 0, F.round(F.lit(100.0) * F.col("stored") / F.col("total"), 1))
    return out.withColumn("success_rate", rate)
