"""Streams over the provider's bar deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import VALUE_FIELDS, with_date
from .common import compact, current_view, run_reduced

BARS, DELIVERIES = "bars", "deliveries"


def earliest(rows: DataFrame) -> DataFrame:
    """Per (symbol, date) the delivery with the least seq, whatever the order of arrival."""
    return rows.groupBy("symbol", "date").agg(*[F.min_by(c, "seq").alias(c) for c in VALUE_FIELDS], F.min("seq").alias("seq"))


def run_dedupe(stream: DataFrame, state: str, available_now: bool = True):
    """Maintain the de-duplicated bar table in ``state`` from a quote stream."""
    return run_reduced(stream, state, BARS, lambda batch: earliest(with_date(batch)), available_now)


def current_bars(spark: SparkSession, state: str) -> DataFrame:
    """The bar table: the earliest delivery of every (symbol, date) over all batches."""
    return current_view(spark, f"{state}/{BARS}", earliest)


def compact_bars(spark: SparkSession, state: str) -> int:
    """Snapshot the bar table so later reads skip the batches merged into it."""
    return compact(spark, f"{state}/{BARS}", earliest)


def merged_deliveries(rows: DataFrame) -> DataFrame:
    """Per delivery (symbol, date, seq), rows seen and the latest fetch time; replays of a delivery share its seq."""
    return rows.groupBy("symbol", "date", "seq").agg(F.sum("rows").alias("rows"), F.max("fetched_at").alias("fetched_at"))


def run_status(stream: DataFrame, state: str, available_now: bool = True):
    """Maintain the deliveries seen, from which ``series_status`` is taken."""
    return run_reduced(stream, state, DELIVERIES,
                       lambda batch: merged_deliveries(with_date(batch).withColumn("rows", F.lit(1))), available_now)


def series_status(spark: SparkSession, state: str) -> DataFrame:
    """Per symbol: distinct bar dates, first and last date, deliveries, rows and latest fetch time."""
    return current_view(spark, f"{state}/{DELIVERIES}", merged_deliveries).groupBy("symbol").agg(
        F.count_distinct("date").alias("bar_dates"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"), F.count_distinct("seq").alias("deliveries"),
        F.sum("rows").alias("rows"), F.max("fetched_at").alias("last_fetched_at"))


def compact_status(spark: SparkSession, state: str) -> int:
    """Snapshot the deliveries seen."""
    return compact(spark, f"{state}/{DELIVERIES}", merged_deliveries)
