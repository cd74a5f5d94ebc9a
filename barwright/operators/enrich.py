"""Enrichment of stored stock files: lineage and completeness metadata in
front of every line of each well-formed file."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_date_prefix
from ..functions.headers import OHLCV, REQUIRED_STOCK_COLUMNS, cell, position
from ..functions.numbers import parse_number
from ..functions.text import file_name, parent_dir_name, strip_csv
from .storefiles import EXACT_NAMES, FIELDS, line_counts, source_of_directory

ENRICHED_COLUMNS = (
    "file_path", "line_no", "symbol", "source", "download_date", "transform_date",
    "data_start_date", "data_end_date", "record_count", "data_quality_score",
    "provider_version", "date", "open", "high", "low", "close", "adj_close", "volume",
)


@dataclass(frozen=True)
class EnrichSettings:
    download_date: dt.date
    transform_date: dt.date
    provider_version: str


def accepted_stock_files(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Stored files with at least one line and every required column (exact case)."""
    has_all = F.lit(True)
    for n in REQUIRED_STOCK_COLUMNS:
        has_all = has_all & F.array_contains(F.col("header"), n)
    return (store_files.where(has_all).join(line_counts(store_lines), "file_path")
            .where(F.col("lines") > 0))


def enrich_rejects(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Stored files enrichment refuses: ``empty`` or ``missing_columns``."""
    missing = F.filter(F.array(*[F.lit(n) for n in REQUIRED_STOCK_COLUMNS]),
                       lambda n: ~F.array_contains(F.col("header"), n))
    rows = store_files.join(line_counts(store_lines), "file_path", "left")
    reason = (F.when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.size(missing) > 0, F.lit("missing_columns")))
    return rows.select("file_path", reason.alias("reason"), missing.alias("missing")).where(
        F.col("reason").isNotNull())


def _exact_typed(files: DataFrame, lines: DataFrame) -> DataFrame:
    header = F.col("header")
    pos = {f: position(header, EXACT_NAMES[f]) for f in ("date", *FIELDS)}
    per_file = files.select("file_path", *[p.alias(f"_p_{f}") for f, p in pos.items()])
    cells = F.col("cells")
    return lines.join(per_file, "file_path").select(
        "file_path", "line_no",
        iso_date_prefix(cell(cells, F.col("_p_date"))).alias("date"),
        *[parse_number(cell(cells, F.col(f"_p_{f}"))).alias(f) for f in FIELDS])


def enrich_stock_files(store_files: DataFrame, store_lines: DataFrame, settings: EnrichSettings) -> DataFrame:
    """Every line of each accepted file, typed, behind nine lineage and quality columns."""
    files = accepted_stock_files(store_files, store_lines).select("file_path", "header")
    typed = _exact_typed(files, store_lines)
    w = Window.partitionBy("file_path")
    any_bad = F.max(F.col("date").isNull().cast("int")).over(w) > 0
    non_null = sum(F.col(c.lower()).isNotNull().cast("int") for c in OHLCV)
    lines = F.count(F.lit(1)).over(w)
    score = F.round(F.lit(100.0) * F.sum(non_null).over(w) / (F.lit(5) * lines), 2)
    directory = parent_dir_name(F.col("file_path"))
    out = typed.select(
        "file_path", "line_no",
        strip_csv(file_name(F.col("file_path"))).alias("symbol"),
        source_of_directory(directory).alias("source"),
        F.lit(settings.download_date).alias("download_date"),
        F.lit(settings.transform_date).alias("transform_date"),
        F.when(~any_bad, F.min("date").over(w)).alias("data_start_date"),
        F.when(~any_bad, F.max("date").over(w)).alias("data_end_date"),
        lines.cast("bigint").alias("record_count"),
        score.cast("double").alias("data_quality_score"),
        F.lit(settings.provider_version).alias("provider_version"),
        "date", *FIELDS)
    return out.select(*ENRICHED_COLUMNS)


def completeness_score(store_files: DataFrame, store_lines: DataFrame) -> DataFrame:
    """Share of non-null OHLCV cells of each accepted stock file with its tier."""
    files = accepted_stock_files(store_files, store_lines).select("file_path", "header")
    typed = _exact_typed(files, store_lines)
    non_null = sum(F.col(c.lower()).isNotNull().cast("int") for c in OHLCV)
    present = sum(F.array_contains(F.col("header"), c).cast("int") for c in OHLCV)
    per = typed.groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"), F.sum(non_null).alias("_nn"))
    per = per.join(files.select("file_path", present.alias("_present")), "file_path")
    raw = F.when((F.col("lines") > 0) & (F.col("_present") > 0),
                 F.lit(100.0) * F.col("_nn") / (F.col("lines") * F.col("_present"))).otherwise(F.lit(0.0))
    return per.select("file_path", F.col("lines").cast("bigint").alias("lines"),
                      F.round(raw, 2).alias("score"), tier_expr(raw).alias("tier"))


def tier_expr(raw: Column) -> Column:
    return F.when(raw >= 95, F.lit("high")).when(raw >= 80, F.lit("medium")).otherwise(F.lit("low"))


def quality_tiers(completeness: DataFrame) -> DataFrame:
    """Files per completeness tier (all three tiers always present) and share."""
    counts = completeness.groupBy("tier").agg(F.count(F.lit(1)).alias("files"))
    tiers = completeness.sparkSession.createDataFrame([("high",), ("medium",), ("low",)], "tier string")
    out = tiers.join(counts, "tier", "left")
    files = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    # three rows: the total is a window over the whole (tiny) result
    total = F.sum(files).over(Window.partitionBy())
    share = F.when(total > 0, F.round(F.lit(100.0) * files / total, 1))
    return out.select("tier", files.alias("files"), share.alias("share"))


def preview_series(enriched: DataFrame, files: int = 3, per_source: int = 2, lines: int = 3) -> DataFrame:
    """First lines of the first enriched files by path, at most ``per_source`` per source."""
    firsts = enriched.select("file_path", "source").distinct()
    w = Window.partitionBy("source").orderBy("file_path")
    picked = (firsts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_source)
              .orderBy("file_path").limit(files).select("file_path"))
    return (enriched.where(F.col("line_no") <= lines).join(picked, "file_path", "left_semi")
            .select("file_path", "line_no", "symbol", "source", "date", "close"))
