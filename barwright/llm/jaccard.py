"""Similarity join of documents by the Jaccard similarity of their word shingles.

The incidence matrix of documents by shingles is multiplied with its transpose
in blocks, without ever forming the parts that cannot matter:

1. Equal sets are one node of the join, however many documents share them.
2. Shingles are ordered by their hashes.  Two sets whose similarity reaches the
   threshold ``t`` share one of the first ``n - ceil(t * n) + 1`` shingles of
   either, and in this random order nearly always one of the first few, so only
   those are dealt to blocks of shingles.
3. Nodes that meet in a block and whose sketches are alike form candidate
   groups.  Their whole sets are brought together once, and overlaps are
   accumulated as sparse matrix-vector products; pairs below the bound that
   their sizes set are discarded.

Shingles and sets are known by 64-bit hashes.  A link is missed only if hashes
collide, two sets share none of their first shingles, or two sketches differ
far more than their sets do, which happens about once in a billion links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved, small_side
from barwright.llm.components import components
from barwright.llm.shingles import Shingler, mix, set_ids

#: Dealt shingles that one block, and shingles that one candidate group, may hold in memory.
BLOCK_SHINGLES, GROUP_SHINGLES = 400_000, 2_000_000
#: How often two similar sets may share none of the shingles that are dealt.
MISSED = 1e-10
#: Nodes of one shingle up to which all pairs are formed at once, and bits in which sketches may differ at a similarity
#: of 85%, plus one per percent below: of 128, they differ in about 10, and in more than 34 less than once in a billion pairs.
FEW, DIFFERENT_BITS = 24, 34


def _signatures(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(width)
    for batch in batches:
        sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for _, n, hashes in shingler.sets(batch.column("text")):
            sizes.append(n)
            ids.append(set_ids(n, hashes))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(np.concatenate(sizes)),
             pa.array(np.concatenate(ids).view(np.int64))], ["doc_id", "text_key", "n_shingles", "node"])


def _blocks(places: np.ndarray, blocks: int) -> list[tuple[int, int, int]]:
    """``(block, begin, end)`` of the blocks that ascending places, spread over all 64-bit values, fall into."""
    block = np.minimum(places * (blocks / 2.0 ** 64), blocks - 1).astype(np.int64)
    begin = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    return list(zip(block[begin].tolist(), begin.tolist(), np.append(begin[1:], len(block)).tolist()))


def _packed(rows: list[tuple[int, dict[str, np.ndarray]]], names: list[str]) -> pa.RecordBatch:
    """One row per block, its arrays as binary cells: millions of values move as a few rows."""
    return pa.RecordBatch.from_arrays(
        [pa.array([b for b, _ in rows], pa.int32()),
         *(pa.array([x[name].tobytes() for _, x in rows], pa.binary()) for name in names)], ["block", *names])


def _unpacked(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=dtype)


def dealt_shingles(percent: int) -> int:
    """How many of the first shingles of a set are dealt.

    Of two similar sets together, each shingle belongs to both with a
    probability of ``percent`` / 100 at least, whatever its place in the order.
    """
    return int(np.ceil(np.log(MISSED) / np.log(1 - min(percent, 99) / 100)))


def _prefixes(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and index of the shingles among which similar sets meet."""
    take = np.minimum(sizes - -(-sizes * percent // 100) + 1, dealt_shingles(percent)) * (sizes > 0)
    row = np.repeat(np.arange(len(sizes)), take)
    return row, np.arange(len(row)) + np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(take) - take), take)


def _sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Three words per set.

    The first two hold a bit of the least shingle in each of 128 parts of all
    hash values, which tells large sets apart.  The third holds the parity of
    the number of shingles in each of 64 other parts, which differs in no more
    bits than the sets differ in shingles and so tells small ones apart.
    """
    out = np.zeros((len(sizes), 3), dtype=np.uint64)
    if len(hashes):
        row, part = np.repeat(np.arange(len(sizes)), sizes), hashes >> np.uint64(57)
        least = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (part[1:] != part[:-1]))))
        bits = (hashes[least] & np.uint64(1)) << (part[least] & np.uint64(63))
        word = 2 * row[least] + (part[least] >> np.uint64(6)).astype(np.int64)
        begin = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        out[word[begin] // 2, word[begin] % 2] = np.bitwise_or.reduceat(bits, begin)
        full = np.flatnonzero(sizes)
        out[full, 2] = np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(8) & np.uint64(63)), (np.cumsum(sizes) - sizes)[full])
    return out


def _alike(sizes: np.ndarray, sketches: np.ndarray, i: np.ndarray | int, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets ``i`` and ``j`` may be similar, by their sizes and sketches."""
    a, b = sizes[i], sizes[j]
    apart = np.bitwise_count(sketches[i] ^ sketches[j]).astype(np.int64)
    return ((100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & (apart[..., 0] + apart[..., 1] <= DIFFERENT_BITS + 85 - percent)
            & ((100 + percent) * apart[..., 2] <= (100 - percent) * (a + b)))


_DEALT = {"shingles": np.uint32, "sizes": np.uint32, "nodes": np.uint64, "sketches": np.uint64}


def _meetings(batches: Iterator[pa.RecordBatch], width: int, percent: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Deals the first shingles of every set to blocks, equal sets once per run of rows.

    Within a block, half of a shingle's hash is enough to know it by: unlike
    shingles that share it only make for a needless comparison.
    """
    shingler, held, size = Shingler(width), [], 0

    def flush() -> pa.RecordBatch:
        places, *columns = [np.concatenate(x) for x in zip(*held)]
        order = np.lexsort((columns[1], places))
        places, nodes = places[order], columns[1][order]
        new = np.concatenate(([True], (places[1:] != places[:-1]) | (nodes[1:] != nodes[:-1])))
        places = places[new]
        columns = [places.astype(np.uint32), *(c[order[new]] for c in columns)]
        return _packed([(b, {name: c[i:j] for name, c in zip(_DEALT, columns)}) for b, i, j in _blocks(places, blocks)], [*_DEALT])

    for batch in batches:
        for _, n, hashes in shingler.sets(batch.column("text")):
            row, at = _prefixes(n, percent)
            held.append((mix(hashes[at]), n[row].astype(np.uint32), set_ids(n, hashes)[row], _sketches(n, hashes)[row]))
            size += len(row)
            if size > BLOCK_SHINGLES:
                yield flush()
                held, size = [], 0
    if size:
        yield flush()


def _crowd_links(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each of many sets in ascending order of size, the index of the group of alike ones that it belongs to."""
    label = np.arange(len(sizes))
    ends = np.searchsorted(sizes, sizes * 100 // percent, side="right")
    for i in range(len(sizes)):
        others = i + 1 + np.flatnonzero(label[i + 1:ends[i]] != label[i])
        others = others[_alike(sizes, sketches, i, others, percent)]
        if len(others):
            labels = np.unique(label[np.append(others, i)])
            label[np.isin(label, labels)] = labels[0]
    return label


def _meet(table: pa.Table, percent: int) -> pa.Table:
    """Links between nodes that meet in a shingle and may be similar; a crowd of them is linked without forming all its pairs."""
    shingles, sizes, nodes, sketches = (_unpacked(table, name, dtype) for name, dtype in _DEALT.items())
    order = np.lexsort((nodes, sizes, shingles))
    order = order[np.concatenate(([True], (shingles[order[1:]] != shingles[order[:-1]]) | (nodes[order[1:]] != nodes[order[:-1]])))]
    shingles, sizes, nodes, sketches = shingles[order], sizes[order].astype(np.int64), nodes[order], sketches.reshape(-1, 3)[order]
    begin = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    length = np.diff(np.append(begin, len(shingles)))
    few = np.repeat(length <= FEW, length)
    found = [np.zeros((0, 2), np.uint64)]
    for apart in range(1, FEW):
        i = np.flatnonzero((shingles[apart:] == shingles[:-apart]) & few[apart:])
        if not len(i):
            break
        alike = _alike(sizes, sketches, i, i + apart, percent)
        found.append(np.stack([nodes[i[alike]], nodes[i[alike] + apart]], 1))
    for a, n in zip(begin[length > FEW], length[length > FEW]):
        label = _crowd_links(sizes[a:a + n], sketches[a:a + n], percent)
        own = np.flatnonzero(label != np.arange(n))
        found.append(np.stack([nodes[a + label[own]], nodes[a + own]], 1))
    links = np.unique(np.concatenate(found), axis=0).view(np.int64)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def _sets_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shingler = Shingler(width)
    for batch in batches:
        for begin, n, hashes in shingler.sets(batch.column("text")):
            rows = batch.slice(begin, len(n))
            same = set_ids(n, hashes).view(np.int64) == rows.column("node").to_numpy(zero_copy_only=False)
            ends = np.cumsum(n)
            cells = [hashes[e - k:e].tobytes() for e, k in zip(ends, n)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("part"), rows.column("node"), pa.array(cells, pa.binary())],
                ["part", "node", "shingles"]).filter(pa.array(same))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the component it belongs to.

    Each set is compared, by one sparse matrix-vector product, with those whose
    sizes and sketches allow a link and that are not in its component yet.  In
    a dense group the first comparison joins nearly all.
    """
    sizes, hashes = np.array([len(x) for x in sets]), np.concatenate(sets)
    sketches = _sketches(sizes, hashes)
    _, columns = np.unique(hashes, return_inverse=True)
    begin = np.cumsum(sizes) - sizes
    mark = np.zeros(columns.max() + 1, dtype=np.int64)
    label = np.arange(len(sets))
    for i in range(len(sets)):
        others = np.flatnonzero(label != label[i])
        others = others[_alike(sizes, sketches, i, others, percent)]
        if not len(others):
            continue
        own, count = columns[begin[i]:begin[i] + sizes[i]], sizes[others]
        start = np.cumsum(count) - count
        mark[own] = 1
        shared = np.add.reduceat(mark[columns[np.arange(count.sum()) + np.repeat(begin[others] - start, count)]], start)
        mark[own] = 0
        linked = others[100 * shared >= percent * (count + sizes[i] - shared)]
        if len(linked):
            labels = np.unique(label[np.append(linked, i)])
            label[np.isin(label, labels)] = labels[0]
    return label


def _link_parts(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each part; the rows of a part follow one another."""
    def linked(nodes: list[int], sets: list[bytes]) -> pa.RecordBatch:
        nodes, first = np.unique(np.array(nodes, dtype=np.int64), return_index=True)
        found = linked_sets([np.frombuffer(sets[i], np.uint64) for i in first], percent)
        own = np.flatnonzero(found != np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[found[own]])], ["a", "b"])

    part, nodes, sets = None, [], []
    for batch in batches:
        for p, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("part", "node", "shingles"))):
            if p != part and len(nodes) > 1:
                yield linked(nodes, sets)
            if p != part:
                part, nodes, sets = p, [], []
            nodes.append(node)
            sets.append(shingles)
    if len(nodes) > 1:
        yield linked(nodes, sets)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``text_key``, a hash of the text, for every row of ``docs``.

    Two documents link when the Jaccard similarity of their sets of
    ``width``-word shingles is ``percent`` / 100 or more.  ``component_id`` is
    the least ``doc_id`` that links lead to, the row's own included.  Texts
    that are null, empty or blank have no shingles and link with nothing; rows
    without a ``doc_id`` take part and get the least id of their component,
    null if it has none.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    rows = saved(texts.mapInArrow(partial(_signatures, width=width),
                                  "doc_id bigint, text_key bigint, n_shingles bigint, node bigint"))
    total = rows.agg(F.sum(F.least("n_shingles", F.lit(dealt_shingles(percent))))).first()[0] or 0
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key")).alias("one"), F.max("n_shingles").alias("n"))

    def meet(table: pa.Table) -> pa.Table:
        return _meet(table, percent)

    met = texts.select("text").mapInArrow(
        partial(_meetings, width=width, percent=percent, blocks=total // BLOCK_SHINGLES + 1),
        "block int, shingles binary, sizes binary, nodes binary, sketches binary") \
        .groupBy("block").applyInArrow(meet, "a bigint, b bigint")
    groups = components(met).select("node", F.col("component").alias("group"))

    # A group too large for one task is cut into slices, and every two slices meet in a part of their own.
    members = saved(groups.join(nodes, "node"))
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("slices"))
    members = members.join(sizes, "group").withColumn("slice", F.pmod("node", F.col("slices")).cast("int")).select(
        "node", F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key"),
        F.explode(F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda k: F.xxhash64(
            "group", F.least("slice", k), F.greatest("slice", k)))).alias("part"))
    members = saved(members)
    parts = texts.join(small_side(members, members.count()),
                       F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))) \
        .select("part", "node", "text").mapInArrow(partial(_sets_of, width=width), "part bigint, node bigint, shingles binary")
    links = parts.repartition("part").sortWithinPartitions("part") \
        .mapInArrow(partial(_link_parts, percent=percent), "a bigint, b bigint")

    linked = components(links)
    labels = nodes.join(linked, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    least = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(labels.join(least, "component").select("node", "component_id"), "node", "left") \
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                .otherwise(F.col("doc_id")).alias("component_id"), "text_key")
