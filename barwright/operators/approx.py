"""Approximate aggregates for very large inputs.

Distinct counts use mergeable HyperLogLog sketches (exact in their small
list mode), quantiles use Spark's streaming quantile summaries with a fixed
relative accuracy; both run as partial + final aggregates with bounded state
per group, whatever the group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import nan_to_null

# Relative rank error of percentile_approx is 1 / ACCURACY.
ACCURACY = 10_000
# log2 of HLL buckets; 2^14 buckets give ~0.8% relative standard error.
HLL_LG_K = 14


def distinct_sketch(c: Column) -> Column:
    return F.hll_sketch_agg(c, HLL_LG_K)


def sketch_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(sketch).cast("bigint")


def close_quantiles(deduped: DataFrame) -> DataFrame:
    """n and approximate quartiles of the closes per symbol; null and NaN closes don't count."""
    q = F.percentile_approx("close", [0.25, 0.5, 0.75], ACCURACY)
    return (deduped.where(nan_to_null(F.col("close")).isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("symbol", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))]))


def volume_by_year(deduped: DataFrame) -> DataFrame:
    """Exact bars, approximate distinct symbols and median volume per year."""
    return (deduped.groupBy(F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("bars"),
                 sketch_estimate(distinct_sketch(F.col("symbol"))).alias("approx_symbols"),
                 F.percentile_approx("volume", 0.5, ACCURACY).cast("bigint").alias("approx_median_volume")))


def distinct_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact non-null count and approximate distinct count of ``value`` per
    ``group`` and over all groups (a row with ``group`` null).  The overall
    figure merges the per-group sketches, so the input is aggregated once."""
    per = (df.where(F.col(value).isNotNull())
           .groupBy(group)
           .agg(F.count(F.lit(1)).alias("rows"), distinct_sketch(F.col(value)).alias("_sk")))
    total = per.agg(F.sum("rows").alias("rows"), F.hll_union_agg("_sk").alias("_sk")).select(
        F.lit(None).cast("string").alias(group), "rows", "_sk")
    both = per.unionByName(total)
    return both.select(group, F.col("rows").cast("bigint").alias("rows"),
                       sketch_estimate(F.col("_sk")).alias("approx_symbols"))
