"""Placement of documents on a weighted tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from a
hash of the document and the child, scaled by the child's weight, and the best
draw wins.  Children are chosen in proportion to their weights, no table of
placements is kept, and a change of weight moves documents only into or out of
the subtree whose weight changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwright.llm.common import saved, small_side

#: Rows that are numbered together in one task.
ROWS_PER_RUN = 250_000


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where it stands, its number and its share of the data."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, filling racks and regions in turn."""
    return [Shard(f"region{i // (per_rack * racks_per_region)}", f"rack{i // per_rack}", i) for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own, so that rows move only into it."""
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"grown{number}", f"grown{number}", number, weight)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The child with the least ``-ln(u) / weight``, where ``u`` is its hash draw in (0, 1)."""
    def cost(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weight).alias("cost"), F.lit(name).alias("name"))
    draws = [cost(name, weight) for name, weight in sorted(children.items()) if weight > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["name"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard on which ``key`` is placed."""
    def weights(level: list[Shard], name: str) -> dict[str, float]:
        out: dict[str, float] = {}
        for shard in level:
            at = str(getattr(shard, name))
            out[at] = out.get(at, 0.0) + shard.weight
        return out

    def choose(level: list[Shard], names: tuple[str, ...]) -> Column:
        name, *below = names
        children = weights(level, name)
        if not below:
            return (_draw(key, children) if len(children) > 1 else F.lit(next(iter(children)))).cast("int")
        inner = {c: choose([s for s in level if getattr(s, name) == c], tuple(below)) for c in sorted(children)}
        if len(inner) == 1:
            return next(iter(inner.values()))
        drawn = _draw(key, children)
        chosen = None
        for child, number in inner.items():
            chosen = F.when(drawn == child, number) if chosen is None else chosen.when(drawn == child, number)
        return chosen

    return choose(tree, ("region", "rack", "number"))


def numbered(rows: DataFrame, group: str, key: str, ties: list[str], slot: str) -> DataFrame:
    """``rows`` with a number from 0 without gaps within each ``group``.

    Rows are numbered in runs of bounded size, dealt by a hash of ``key``, and
    each run starts where the runs before it end.
    """
    runs = int(rows.count() // ROWS_PER_RUN) + 1
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(key, *ties), F.lit(runs)))
    counts = rows.groupBy(group, "_run").count()
    before = Window.partitionBy(group).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(group, "_run").orderBy(key, *ties))
    return rows.withColumn("_own", own).join(small_side(counts, runs), [group, "_run"]) \
        .withColumn(slot, F.col("_before") + F.col("_own") - 1).drop("_run", "_own", "_before")


def place(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` for every row.

    ``doc_id`` and the tree alone decide the shard (``law`` is ``key``), so
    repeated rows share one and rows without an id stand together.  ``size`` is
    the text's UTF-8 bytes plus 1, ``slot`` the row's number within its shard,
    ``grown_shard`` its place once the tree has one more shard.  A null text
    counts as empty; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard")))
    return numbered(rows, "shard", "doc_id", ["size", "text_crc32"], "slot") \
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
