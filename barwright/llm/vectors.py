"""Links between embedding vectors of high cosine similarity.

The matrix of unit vectors is multiplied with its transpose in tiles.  Vectors
are packed into chunks once; every two chunks meet in a task that reads them
from where they are stored, so no vector is shuffled more than once however
many there are.  Products in single precision pick the pairs that are then
verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved
from barwright.llm.components import components

#: Numbers in the vectors of one chunk, and vectors of a chunk that are multiplied at once with another chunk.
CHUNK_NUMBERS, ROWS_AT_ONCE = 1 << 20, 256
#: Room per component for the rounding of products in single precision; pairs let in by it are verified in double.
ROUNDING = 1.2e-7

_CHUNK = "width int, chunk bigint, nodes binary, copies binary, vectors binary"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packs vectors of equal length into rows, each named by its first node."""
    held: dict[int, list[tuple[int, int, bytes]]] = {}

    def packed(width: int) -> pa.RecordBatch:
        nodes, copies, cells = zip(*held.pop(width))
        return pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int32()), pa.array([nodes[0]], pa.int64()), pa.array([np.array(nodes, np.int64).tobytes()], pa.binary()),
             pa.array([np.array(copies, np.int64).tobytes()], pa.binary()), pa.array([b"".join(cells)], pa.binary())],
            ["width", "chunk", "nodes", "copies", "vectors"])

    for batch in batches:
        for node, copies, vector in zip(*(batch.column(c).to_pylist() for c in ("node", "copies", "embedding"))):
            rows = held.setdefault(len(vector), [])
            rows.append((node, copies, np.array(vector, dtype=np.float32).tobytes()))
            if len(rows) * len(vector) >= 2 * CHUNK_NUMBERS:
                yield packed(len(vector))
    for width in list(held):
        yield packed(width)


def _joined(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``label``, which names the least member of each group, after linking every ``x`` with its ``y``."""
    while True:
        a, b = label[x], label[y]
        new = a != b
        if not new.any():
            return label
        x, y, a, b = x[new], y[new], a[new], b[new]
        least = np.arange(len(label))
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least = least[least]
        label = least[label]


def _compare(left: dict, right: dict, width: int, cosine: float) -> pa.RecordBatch:
    """Links between the vectors of two chunks, or within one that is given twice.

    Rows with ``links`` count the linked rows of the table for node ``a``; the
    others join every group of linked vectors to one of its members.
    """
    same = left["chunk"] == right["chunk"]
    sides = [left] if same else [left, right]
    nodes, copies = (np.concatenate([np.frombuffer(side[name], np.int64) for side in sides]) for name in ("nodes", "copies"))
    vectors = np.concatenate([np.frombuffer(side["vectors"], np.float32).reshape(-1, width) for side in sides]).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    units = (vectors / norms[:, None]).astype(np.float32)
    count = len(left["nodes"]) // 8
    first = 0 if same else count
    others = np.ascontiguousarray(units[first:].T)
    links, label = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    for begin in range(0, count, ROWS_AT_ONCE):
        near = units[begin:min(count, begin + ROWS_AT_ONCE)] @ others >= np.float32(cosine - ROUNDING * (width + 8))
        found = np.flatnonzero(near)
        for k in range(0, len(found), 1 << 16):
            x, y = np.divmod(found[k:k + (1 << 16)], others.shape[1])
            x, y = x + begin, y + first
            linked = (x != y) & (np.einsum("ij,ij->i", vectors[x], vectors[y]) >= cosine * norms[x] * norms[y])
            x, y = x[linked], y[linked]
            np.add.at(links, x, copies[y])
            if not same:
                np.add.at(links, y, copies[x])
            label = _joined(label, x, y)
    linked, own = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.append(nodes[linked], nodes[label[own]])), pa.array(np.append(nodes[linked], nodes[own])),
         pa.array(np.append(links[linked], np.zeros(len(own), np.int64)))], ["a", "b", "links"])


def similar_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    ``n_links`` counts the other rows whose cosine with this one is ``cosine``
    or more, equal vectors included; ``component_id`` is the least ``vec_id``
    that links lead to; ``kept`` marks the row that has it.  Vectors that are
    null, empty or zero, or hold null or non-finite numbers, link with nothing,
    and vectors of unequal lengths don't either.  Rows without a ``vec_id``
    take part; other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    valid = F.coalesce(F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = saved(embeddings.select("vec_id", F.when(valid, F.col("embedding").cast("array<float>")).alias("embedding"))
                 .withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding", F.hash("embedding")))))
    groups = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.first("embedding").alias("embedding"))
    groups = saved(groups)

    numbers = groups.agg(F.sum(F.size("embedding").cast("bigint"))).first()[0] or 0
    chunks = saved(groups.select("node", "copies", "embedding").repartition(numbers // CHUNK_NUMBERS + 1).mapInArrow(_chunks, _CHUNK))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                yield _compare(row["x"], row["y"], row["width"], cosine)

    sides = [chunks.select(F.col("width").alias(f"{side}_width"), F.struct("chunk", "nodes", "copies", "vectors").alias(side)) for side in "xy"]
    pairs = sides[0].join(sides[1].hint("shuffle_replicate_nl"),
                          (F.col("x_width") == F.col("y_width")) & (F.col("x.chunk") <= F.col("y.chunk")))
    found = saved(pairs.select(F.col("x_width").alias("width"), "x", "y").mapInArrow(compare, "a bigint, b bigint, links bigint"))
    links = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = groups.select("node", "copies", "least").join(components(found.where("links = 0")), "node", "left") \
        .join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = labels.join(least, "component").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(labels, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
