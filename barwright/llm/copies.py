"""Groups of documents with exactly the same text.

A text's fingerprint is a polynomial of its UTF-8 bytes ``b``, the sum of
``b[i] * BASE**i`` modulo a prime, for several bases.  The fingerprint of a text
is that of its pieces, each times ``BASE`` to the power of its offset, added up.
So the pieces of a huge text are worked out in parallel, in any order.

Texts with equal fingerprints are then compared piece by piece: where the least
and the greatest of all pieces at one offset are the same, all are.  Both are
partial aggregates, so a large group is never gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import saved, small_side

PRIME = 2**31 - 1
#: Four points at which the polynomial is taken; equal values of unequal texts are all but impossible by chance.
BASES = np.array([1_103_515_245, 69_069_133, 1_812_433_253, 1_566_083_941], dtype=np.int64) % PRIME
#: Bytes per row of the matrix product; 255 * PRIME * ROW stays below 2**53.
ROW = 1_024
#: Bytes per piece.  Texts up to this long are one piece.
PIECE = 1 << 20


def _powers(bases: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` powers of each base, a row per exponent."""
    out = np.ones((count, len(bases)), dtype=np.int64)
    for i in range(1, count):
        out[i] = out[i - 1] * bases % PRIME
    return out


class Polynomial:
    """Fingerprints of byte strings up to ``PIECE`` long."""

    def __init__(self):
        self.within = _powers(BASES, ROW).astype(np.float64)
        self.rows = _powers(np.array([pow(int(b), ROW, PRIME) for b in BASES]), PIECE // ROW + 1)

    def of(self, data: bytes, offset: int = 0) -> list[int]:
        """The share of ``data`` in the fingerprint of a text that holds it ``offset`` bytes from its start."""
        rows = np.frombuffer(data.ljust(-(-len(data) // ROW) * ROW, b"\0"), dtype=np.uint8).reshape(-1, ROW)
        values = (rows.astype(np.float64) @ self.within).astype(np.int64) % PRIME
        values = (values * self.rows[:len(values)] % PRIME).sum(0) % PRIME
        return [int(v) * pow(int(b), offset, PRIME) % PRIME for v, b in zip(values, BASES)]


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the column ``piece`` by its share in the fingerprint."""
    polynomial = Polynomial()
    for batch in batches:
        shares = [polynomial.of(piece.as_buffer().to_pybytes(), offset.as_py())
                  for piece, offset in zip(batch.column("piece"), batch.column("offset"))]
        kept = [n for n in batch.schema.names if n not in ("piece", "offset")]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), pa.array(shares, pa.list_(pa.int64()))],
                                         [*kept, "fingerprint"])


def _pieces(text: Column) -> Column:
    """An array of ``(offset, piece)`` over the UTF-8 bytes of a text; an empty text is one empty piece."""
    data = F.encode(text, "UTF-8")
    offsets = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(PIECE))
    return F.transform(offsets, lambda at: F.struct(at.cast("long").alias("offset"), F.substring(data, at + 1, F.lit(PIECE)).alias("piece")))


def fingerprinted(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_bytes``, ``text_sha256`` and ``fingerprint`` of every row; null texts count as empty."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256"), "text")
    names = "doc_id, text_key, n_bytes, text_sha256".split(", ")
    schema = f"doc_id {id_type}, text_key bigint, n_bytes int, text_sha256 string"
    short = rows.where(F.col("n_bytes") <= PIECE) \
        .select(*names, F.lit(0).cast("long").alias("offset"), F.encode("text", "UTF-8").alias("piece")) \
        .mapInArrow(_fingerprints, f"{schema}, fingerprint array<bigint>")
    pieces = rows.where(F.col("n_bytes") > PIECE).withColumn("row", F.monotonically_increasing_id()) \
        .select(*names, "row", F.explode(_pieces(F.col("text"))).alias("at")).select(*names, "row", "at.*") \
        .repartition("row", "offset").mapInArrow(_fingerprints, f"{schema}, row bigint, fingerprint array<bigint>")
    long = pieces.groupBy(*names, "row").agg(
        F.array(*(F.sum(F.col("fingerprint")[i]) % PRIME for i in range(len(BASES)))).alias("fingerprint")).drop("row")
    return short.unionByName(long)


def _groups(rows: DataFrame) -> DataFrame:
    """Size and staying row of every ``group`` of two rows or more."""
    groups = saved(rows.groupBy(F.col("group").alias("_group")).agg(
        F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row")).alias("stays")).where("group_size > 1"))
    return small_side(groups, groups.count())


def _unequal(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Those ``group`` values of ``rows`` whose texts are not all the same."""
    members = saved(rows.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "group").distinct())
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.join(small_side(members, members.count()),
                        F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))) \
        .select("group", F.explode(_pieces(F.col("text"))).alias("at"))
    return pieces.groupBy("group", "at.offset").agg(F.min("at.piece").alias("least"), F.max("at.piece").alias("most")) \
        .where("least <> most").select("group").distinct()


def equal_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Rows whose texts are the same, byte by byte, form a group of ``group_size``
    rows.  The row with the largest ``doc_id`` stays; it alone is marked
    ``kept``, and ``keep_id`` is its id.  Null texts count as empty.  Of rows
    that repeat that id and text, one stays.  Rows without a ``doc_id`` come
    last; a group of such rows has a null ``keep_id``.  Texts may be as long as a
    Spark string.  Other columns are ignored, and an empty table gives no rows.
    """
    group = F.struct("fingerprint", "n_bytes", F.lit("").alias("split"))
    # stored, so that the numbers given to rows stay the same however often they are read
    rows = saved(fingerprinted(docs).withColumn("group", group).drop("fingerprint", "n_bytes")
                 .withColumn("row", F.monotonically_increasing_id()))
    groups = _groups(rows)
    unequal = saved(_unequal(docs, rows.join(groups, F.col("group") == F.col("_group"))))
    if not unequal.isEmpty():
        mixed = unequal.select(F.col("group").alias("_group"))
        split = F.when(F.col("_group").isNull(), "").otherwise(F.col("text_sha256"))
        rows = rows.join(mixed, F.col("group") == F.col("_group"), "left") \
            .withColumn("group", F.struct("group.fingerprint", "group.n_bytes", split.alias("split"))).drop("_group")
        groups = _groups(rows)
    return rows.join(groups, F.col("group") == F.col("_group"), "left").select(
        "doc_id", F.when(F.col("_group").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("stays.row"), F.lit(True)).alias("kept"), "text_sha256")
