"""Short codes for embedding vectors: each is cut into parts, and each part named by the nearest entry of a codebook.

Codebooks are learned by Lloyd's rounds over resident members.  Every part
lives in the partition that owns its position and entry, split further by a
salt, as one entry may attract a large share of all parts.  Owners add up
their members to move the entries.  Then each member looks for its nearest
entry again, and only those that find another one go through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved, small_side
from barwright.llm.lattice import Sums, finite, listed, moved, points, sums_schema, total

#: Vectors per salt: about as many members of one position and entry share a partition at most.
SALT_ROWS = 2_048
HOME = ["position", "entry", "salt"]
MEMBERS = "position int, entry int, salt int, part binary"


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first among equals, and its squared distance."""
    most = max(int(np.abs(parts).max(initial=1)), int(np.abs(entries).max(initial=1)))
    # products of doubles are exact up to 53 bits
    number = np.float64 if 4 * most * most * parts.shape[1] < 1 << 53 else np.int64
    found = (entries.astype(number) ** 2).sum(1) - parts.astype(number) @ (2 * entries.astype(number).T)
    entry = found.argmin(1)
    return entry, ((parts - entries[entry]) ** 2).sum(1)


def _cut(vectors: pa.Array, scale: int, positions: int) -> np.ndarray:
    """Vectors as positions x rows x components; lengths that don't divide evenly are filled up with zeros."""
    whole = points(vectors, scale)
    whole = np.pad(whole, ((0, 0), (0, -whole.shape[1] % positions)))
    return whole.reshape(len(whole), positions, whole.shape[1] // positions).transpose(1, 0, 2)


def _members(position: int, entry: np.ndarray, salt: pa.Array, part: pa.Array) -> list[pa.Array]:
    return [pa.array(np.full(len(entry), position, dtype=np.int32)), pa.array(entry.astype(np.int32)), salt, part]


def _place(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    """Every part of every vector with its nearest entry."""
    for batch in batches:
        if batch.num_rows:
            for position, parts in enumerate(_cut(batch.column("embedding"), scale, len(codebooks))):
                entry, _ = nearest(parts, codebooks[position])
                cells = pa.array([p.tobytes() for p in parts.astype(np.int32)], pa.binary())
                yield pa.RecordBatch.from_arrays(_members(position, entry, batch.column("salt"), cells), HOME + ["part"])


def _parts(cells: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), dtype=np.int32).reshape(-1, width).astype(np.int64)


def _add_up(batches: Iterator[pa.RecordBatch], shape: tuple[int, int, int]) -> Iterator[pa.RecordBatch]:
    """The sums of the members that live in this partition."""
    positions, entries, width = shape
    sums = Sums(positions * entries, width)
    for batch in batches:
        place = batch.column("position").to_numpy().astype(np.int64) * entries + batch.column("entry").to_numpy()
        sums.add(place, _parts(batch.column("part"), width))
    yield sums.batch()


def _look_again(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Members with their nearest entry under moved codebooks, and whether it is another one."""
    for batch in batches:
        position, before = batch.column("position").to_numpy(), batch.column("entry").to_numpy()
        parts, entry = _parts(batch.column("part"), codebooks.shape[2]), before.copy()
        for p in np.unique(position):
            rows = position == p
            entry[rows] = nearest(parts[rows], codebooks[p])[0]
        yield pa.RecordBatch.from_arrays(
            [batch.column("position"), pa.array(entry), batch.column("salt"), batch.column("part"), pa.array(entry != before)],
            HOME + ["part", "leaves"])


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows with finite vectors of the most frequent length, the greater one of two."""
    vectors = embeddings.where(finite("embedding") & (F.size("embedding") > 0))
    lengths = vectors.groupBy(F.size("embedding").alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return vectors.where(F.size("embedding") == (first["length"] if first else 0))


def learn_codebooks(vectors: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Codebooks (position x entry x component) for ``usable`` vectors, begun with those of the least ids."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(entries).toArrow()
    codebooks = np.ascontiguousarray(_cut(first.column("embedding").combine_chunks(), scale, positions))
    if not codebooks.size:
        return codebooks
    salts = vectors.count() // SALT_ROWS + 1
    salted = vectors.select("embedding", F.pmod(F.xxhash64("vec_id"), F.lit(salts)).cast("int").alias("salt"))
    # what is kept on the executors' disks is worked out anew where an executor is lost
    kept = [salted.mapInArrow(partial(_place, codebooks=codebooks, scale=scale), MEMBERS)
            .repartition(*HOME).persist(StorageLevel.DISK_ONLY)]
    members = kept[0]
    for left in reversed(range(rounds)):
        shape = codebooks.shape
        sums = members.mapInArrow(partial(_add_up, shape=shape), sums_schema(shape[2]))
        codebooks = moved(codebooks.reshape(-1, shape[2]), sums).reshape(shape)
        if left:
            seen = members.mapInArrow(partial(_look_again, codebooks=codebooks), MEMBERS + ", leaves boolean").persist(StorageLevel.DISK_ONLY)
            movers = seen.where("leaves").drop("leaves").repartition(*HOME).persist(StorageLevel.DISK_ONLY)
            members = seen.where("not leaves").drop("leaves").unionByName(movers)
            kept += [seen, movers]
    for frame in kept:
        frame.unpersist()
    return codebooks


def _encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = [nearest(parts, book) for parts, book in zip(_cut(batch.column("embedding"), scale, len(codebooks)), codebooks)]
            codes = np.stack([entry for entry, _ in found], 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(["".join(f"{e:02x}" for e in row) for row in codes.tolist()]),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])


def vector_codes(embeddings: DataFrame, positions: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256``.

    Components count as ``floor(scale * x)``.  ``code`` holds two hexadecimal
    digits per position, ``error`` the squared distance between the vector and
    the entries that stand for it, and ``label_error`` its sum over all rows of
    the same ``label``, nulls being one label.

    Left out are vectors that are null or empty, hold null or non-finite
    numbers, or have another length than most.  Repeated rows count as
    often as they occur.  With fewer than ``entries`` vectors the codebooks are
    that short; an empty table gives no rows.  Scaled components beyond 2**27
    count as 2**27, and sums beyond 64 bits as the largest number.  Columns
    other than ``vec_id``, ``label`` and ``embedding`` are ignored.
    """
    vectors = usable(embeddings.select("vec_id", "label", "embedding"))
    codebooks = learn_codebooks(vectors, positions, entries, rounds, scale)
    types = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    coded = vectors.mapInArrow(partial(_encode, codebooks=codebooks, scale=scale),
                               f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")
    by_label = saved(coded.groupBy(F.col("label").alias("_label")).agg(total("error").alias("label_error")))
    return coded.join(small_side(by_label, by_label.count()), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error",
        F.lit(hashlib.sha256(listed(codebooks.ravel())).hexdigest()).alias("codebooks_sha256"))
