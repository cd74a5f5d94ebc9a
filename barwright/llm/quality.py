"""Quality of documents, learned without labels from overlapping heuristics.

Each heuristic labeller calls a text good or bad, or keeps out of it.  An
expectation-maximisation over all their votes estimates how accurate each one
is and what the texts' labels probably are; a linear scorer on hashed word
shapes is trained on those labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import schema_with
from barwright.llm.labelmodel import ABSTAIN, fit_linear, label_model
from barwright.llm.shingles import byte_lengths, joined_bytes, mix

#: Documents that the scorer is fitted on, the longest text among them, and the number of hashed features.
FIT_ROWS, FIT_CHARS, BUCKETS = 6_000, 200_000, 512

#: Heuristic labellers: what they measure, the value up to which a text is good, and the value from which it is bad.
LABELLERS = (("symbols", 0.07, 0.15), ("capitals", 0.15, 0.4), ("repeated", 0.05, 0.2), ("seen_before", 0.75, 0.9),
             ("bare_symbols", 0.02, 0.15), ("odd_ends", 0.15, 0.5), ("digits", 0.15, 0.4))

#: How often a text is taken to be as its worst vote says, before the labellers' accuracies are known.
FIRST_GUESS_TRUST = 0.9

_RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: A letter, a capital or a digit stands for all of its kind; other characters stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data``."""
    up = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    down = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    np.multiply.accumulate(up, out=up)
    np.multiply.accumulate(down, out=down)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[data] * up[:-1])))
    return mix((sums[ends] - sums[starts]) * down[starts])


def _measured(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the labellers measure, and the share of each hashed word shape, for rows that end at ``bounds``."""
    count = len(bounds)
    row_of = partial(np.searchsorted, bounds, side="right")
    shape, blank = _SHAPE[data], _BLANK[data]
    begin = np.concatenate(([0], bounds[:-1]))

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags)))
        return (sums[bounds] - sums[begin]).astype(np.float64)

    visible = np.maximum(1, share(~blank))
    letters = np.maximum(1, share((shape == ord("a")) | (shape == ord("A"))))
    plain = (shape == ord("a")) | (shape == ord("A")) | (shape == ord("0"))
    edges = np.diff(np.concatenate(([True], blank, [True])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    row = row_of(starts)
    words = np.bincount(row, minlength=count)
    per_word = np.maximum(1, words)

    def of_words(flags: np.ndarray) -> np.ndarray:
        return np.bincount(row[flags], minlength=count) / per_word

    whole = _hashes(data, starts, ends)
    again = np.zeros(len(row), dtype=bool)
    again[1:] = (whole[1:] == whole[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((whole, row))
    seen = np.zeros(len(row), dtype=bool)
    seen[order[1:]] = (whole[order[1:]] == whole[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    good_part = np.concatenate(([0], np.cumsum(plain)))
    no_letters = good_part[ends] == good_part[starts]
    odd_end = ~plain[ends - 1] & ~np.isin(data[ends - 1], list(b".,;:?!'\")")) | (ends - starts > 2) & (data[ends - 1] == data[ends - 2]) & ~plain[ends - 1]
    measures = np.stack([
        share(~plain & ~blank) / visible, share(shape == ord("A")) / letters, of_words(again), of_words(seen) * (words > 50),
        of_words(no_letters), of_words(odd_end), share(shape == ord("0")) / visible], 1)

    changed = np.ones(len(data), dtype=bool)
    changed[1:] = (shape[1:] != shape[:-1]) | ~plain[1:]
    place = np.concatenate(([0], np.cumsum(changed)))
    shapes = _hashes(shape[changed], place[starts], place[ends])
    shapes[again] = 1
    features = np.zeros((count, BUCKETS))
    np.add.at(features, (row, (mix(shapes) >> np.uint64(32)).astype(np.int64) % BUCKETS), 1)
    return measures, np.sqrt(features / per_word[:, None])


def measured(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Measures and features for runs of rows."""
    lengths = byte_lengths(texts)
    ends = np.cumsum(lengths)
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + _RUN_BYTES, side="right")))
        yield _measured(joined_bytes(texts[begin:end]), np.cumsum(lengths[begin:end] + 1))
        begin = end


def votes(measures: np.ndarray) -> np.ndarray:
    """The labellers' votes: 1 for good, 0 for bad."""
    good, bad = (np.array([labeller[k] for labeller in LABELLERS]) for k in (1, 2))
    return np.where(measures >= bad, 0, np.where(measures <= good, 1, ABSTAIN))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each pattern of votes in a task and how many texts have it."""
    total: Counter[bytes] = Counter()
    for batch in batches:
        for measures, _ in measured(batch.column("text")):
            total.update(row.tobytes() for row in votes(measures).astype(np.int8))
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()), pa.array(list(total.values()), pa.int64())], ["pattern", "n"])


def probable_labels(docs: DataFrame) -> dict[bytes, float]:
    """How likely a text with each pattern of votes is good, by the votes on all documents.

    The labellers can form ``3 ** len(LABELLERS)`` patterns at most.
    """
    rows = docs.select("text").mapInArrow(_patterns, "pattern binary, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")) \
        .orderBy("pattern").collect()
    if not rows:
        return {}
    said = np.frombuffer(b"".join(r["pattern"] for r in rows), dtype=np.int8).reshape(len(rows), -1)
    belief, _ = label_model(said, np.where((said == 0).any(1), 0.0, 1.0), given=FIRST_GUESS_TRUST, counts=np.array([r["n"] for r in rows]))
    return {bytes(r["pattern"]): float(p) for r, p in zip(rows, belief)}


def fit(texts: pa.Array, labels: Mapping[bytes, float]) -> np.ndarray:
    """Weights of the scorer, its intercept last, from texts and the label of each pattern of votes; without texts all are 0."""
    if not len(texts):
        return np.zeros(BUCKETS + 1)
    measures, features = (np.concatenate(x) for x in zip(*measured(texts)))
    target = np.array([labels[row.tobytes()] for row in votes(measures).astype(np.int8)])
    return fit_linear(features, target, ridge=0.1)


def fit_on(docs: DataFrame) -> np.ndarray:
    """The labellers' accuracies come from all documents, the scorer's weights from
    at most ``FIT_ROWS`` of them, chosen by a hash of their ids."""
    labels = probable_labels(docs)
    chosen = docs.where(F.length("text") <= FIT_CHARS).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    rows = docs.select("doc_id", "text").where(F.length("text") <= FIT_CHARS).join(F.broadcast(chosen), "doc_id") \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "text").select("text").limit(FIT_ROWS).toArrow().combine_chunks()
    return fit(rows.column("text").chunk(0) if rows.num_rows else pa.array([], pa.string()), labels)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [np.zeros(0)]
        for _, features in measured(batch.column("text")):
            parts.append(1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30))))
        yield batch.append_column("quality", pa.array(np.concatenate(parts)))


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The rows of ``docs`` with ``quality``, from 0 to 1; texts from 0.5 on are worth keeping.

    Null and empty texts have no word shapes and score by the intercept alone.
    Each row is scored by itself, repeated or not, and texts of any length whole.
    All columns are kept; one named ``quality`` is replaced.
    """
    docs = docs.drop("quality")
    return docs.mapInArrow(partial(_score, weights=weights), schema_with(docs, "quality", "double"))
