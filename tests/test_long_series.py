"""Series too long for one task, and stored bars too many to shuffle."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from barwright.operators import bars as ops
from barwright.plans import jobs
from barwright.sources.buckets import write_buckets
from barwright.sources.tables import Tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("direction", ["future", "past"])
@pytest.mark.parametrize("width", [1, 2, 5, 400])
def test_slices_are_filled_like_whole_series(spark, width, direction):
    """Made-up bars every minute with long runs of nulls; slices of 1 minute hold fewer rows than may be looked ahead."""
    time = F.timestamp_seconds(F.col("id") * 60 + F.when(F.col("id") % 7 == 0, 30).otherwise(0))
    bars = spark.range(600).select(F.concat(F.lit("S"), F.col("id") % 2).alias("symbol"), time.alias("time"), *[
        F.when(F.pmod(F.xxhash64("id", F.lit(c)), F.lit(10)) > 6, F.col("id").cast("bigint" if c == "volume" else "double")).alias(c)
        for c in ops.VALUE_FIELDS])
    got = ops.fill_gaps_in_slices(bars, F.floor(F.unix_timestamp("time") / (60 * width)), "time", direction=direction)
    assert _same(got, ops.fill_gaps(bars.withColumnRenamed("time", "date"), direction=direction).withColumnRenamed("date", "time"))


def test_bucketed_bars_are_joined_without_a_shuffle(spark, sf001, scratch):
    stored = Tables(spark, sf001).stored_bars()
    table = f"bars_{uuid.uuid4().hex}"
    bars = write_buckets(stored, table, os.path.join(scratch, "bars"), 8)
    symbols = Tables(spark, sf001).quotes().select("symbol").distinct()
    joined = bars.join(symbols.hint("merge"), "symbol", "left_semi")
    to_bars, scan = joined._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")[:2]
    assert table in scan and "Bucketed: true" in scan and "SortMergeJoin" in to_bars and "Exchange" not in to_bars
    assert _same(joined, stored.join(symbols, "symbol", "left_semi")) and joined.count() > 0
    spark.sql(f"DROP TABLE {table}")


def test_adjusting_for_splits_again_changes_nothing(spark, sf001):
    once = ops.split_adjusted(ops.dedupe_bars(Tables(spark, sf001).quotes()))
    assert once.where("price_factor <> 1").count() > 0
    assert ops.split_adjusted(once).where("price_factor <> 1").count() == 0


def test_the_merged_listing_is_replaced_after_comparing(spark, sf001, scratch):
    assert jobs.run_listing_update(spark, sf001, scratch).count() > 0
    assert jobs.run_listing_update(spark, sf001, scratch).count() == 0
