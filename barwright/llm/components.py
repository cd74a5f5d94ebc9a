"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved


def _to_least(pairs: DataFrame) -> DataFrame:
    """``(node, least)``: for each ``a``, the least of itself and its ``b``."""
    return pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``: bigint).

    ``component`` is the least node that links lead to.  Each round hangs the
    neighbours of a node under the least of them, larger ones first and then
    smaller ones, which leaves a star per component after a number of rounds
    that grows with the logarithm of the longest path.  Nodes with very many
    links are reduced by partial aggregates and plain joins, which the planner
    can split.  Self-links and repeated links do no harm; no links give no rows.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0] or state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_to_least(both), F.col("a") == F.col("node")).where("b > a") \
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_to_least(large), F.col("a") == F.col("node")) \
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = saved(small)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
