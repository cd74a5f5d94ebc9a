"""Standardising raw crypto dump lines as they arrive.

A file's rows count only while every line seen so far has a valid date.  Each
micro-batch stores its own lines and, per file, how many there were and how
many had a bad date.  The counts are added up when the result is read, so one
bad line withdraws all rows of its file, whenever it arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import crypto as cr
from .common import current_view, run_available, write_batch


def run_crypto_stream(lines_stream: DataFrame, state: str, available_now: bool = True):
    """Store arriving lines and their counts per file in ``state``."""
    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, f"{state}/lines")
        write_batch(cr.line_counts(batch), batch_id, f"{state}/counts")
    return run_available(lines_stream.writeStream.foreachBatch(store), f"{state}/checkpoint", available_now)


def _added_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy("file_path").agg(F.sum("lines").alias("lines"), F.sum("bad_dates").alias("bad_dates"))


def current_rows(spark: SparkSession, crypto_files: DataFrame, state: str, download_date: dt.date) -> DataFrame:
    """Standard rows of every file whose lines so far are all valid; lines that arrived repeatedly count once."""
    verdicts = cr.judge_files(crypto_files, current_view(spark, f"{state}/counts", _added_up))
    lines = spark.read.parquet(f"{state}/lines").drop("batch_id").dropDuplicates(["file_path", "line_no"])
    return cr.standardize_lines(verdicts, lines, download_date)
