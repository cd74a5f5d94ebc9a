"""Flat review export and the cross-file column audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.headers import EXPECTED_PRICE_COLUMNS


def flatten_review(review: DataFrame) -> DataFrame:
    """Lists become counts; failed files keep path, symbol, error and score 0."""
    ok = F.col("error").isNull()
    return review.select(
        "file_path", "symbol", "error", "rows", "start_date", "end_date",
        F.when(ok, F.size("missing_columns")).alias("missing_count"),
        F.when(ok, F.size("extra_columns")).alias("extra_count"),
        F.col("rules_broken").alias("issue_count"), "zero_volume_days", "is_recent",
        F.when(ok, F.col("score")).otherwise(F.lit(0.0)).alias("score"))


def column_audit(store_files: DataFrame) -> DataFrame:
    """Per header name (after the date column): files with it and without it,
    and whether it is an expected price column.  Expected names are listed
    even when no file has them."""
    all_files = "\u0000files"  # sentinel name every file carries: counts the files
    files = store_files.where(F.size("header") > 0).select(
        F.array_union(F.array(F.lit(all_files)), F.array_distinct(F.slice("header", F.lit(2), F.size("header")))).alias("cols"))
    seen = (files.select(F.explode("cols").alias("column"))
            .groupBy("column").agg(F.count(F.lit(1)).alias("files_with")))
    expected = store_files.sparkSession.createDataFrame([(c,) for c in EXPECTED_PRICE_COLUMNS], "column string")
    names = seen.join(expected.withColumn("expected", F.lit(True)), "column", "full")
    with_n = F.coalesce(F.col("files_with"), F.lit(0)).cast("bigint")
    # one row per distinct header name: the file total is a window over that small result
    n_files = F.coalesce(F.max(F.when(F.col("column") == all_files, F.col("files_with"))).over(Window.partitionBy()),
                         F.lit(0))
    out = names.select("column", with_n.alias("files_with"),
                       (n_files - with_n).cast("bigint").alias("files_missing"),
                       F.coalesce(F.col("expected"), F.lit(False)).alias("expected"))
    return out.where(F.col("column") != all_files)
