"""Toxicity of documents, learned from many weak voters.

A voter is a word or a word beginning that, when it makes up a given share of
a text, votes for "toxic".  Voters come from a short lexicon and from the words
that set labelled toxic documents apart.  A generative model estimates how far
each voter and the given labels can be trusted and how far voters repeat each
other; a linear classifier on the voters is trained on its posterior labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import schema_with
from barwright.llm.labelmodel import ABSTAIN, fit_linear, label_model
from barwright.llm.shingles import byte_lengths, joined_bytes, mix

#: English insults that vote whether or not labelled documents hold them.
LEXICON = ("bastard", "bitch", "clown", "crap", "disgusting", "dumb", "fool", "idiot", "imbecile", "loser",
           "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
#: Labelled rows that the classifier is fitted on at most, the longest text among them, and its number of voters.
FIT_ROWS, FIT_CHARS, VOTERS = 6_000, 200_000, 400
#: How often the given labels are taken to be right.
LABEL_TRUST = 0.995
#: Shares of a text's words from which a voter speaks up.
SHARES = (0.0, 0.002, 0.005, 0.01, 0.02)

_BEGINNINGS = (4, 5, 6, 7, 8, 10)
_RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_WORD = np.zeros(256, dtype=np.int8)
_WORD[[*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0x80, 0x100)]] = 1
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _beginnings(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and hash of the words of lower-case text, whole and cut to their first bytes."""
    up = np.full(len(data) + 1, _BASE, dtype=np.uint64)
    up[0] = 1
    down = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    down[0] = 1
    np.multiply.accumulate(up, out=up)
    np.multiply.accumulate(down, out=down)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:-1], out=sums[1:])
    edges = np.diff(np.concatenate(([0], _WORD[data], [0])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    yield starts, mix((sums[ends] - sums[starts]) * down[starts])
    for size in _BEGINNINGS:
        long = ends - starts > size
        first = starts[long]
        yield first, mix((sums[first + size] - sums[first]) * down[first] + np.uint64(size))


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    return np.array([next(_beginnings(np.frombuffer(w.encode(), dtype=np.uint8)))[1][0] for w in words], dtype=np.uint64)


def _counted(texts: pa.Array, known: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: words per row, then row, hash and count of each word beginning, of the ``known`` ones if given."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = byte_lengths(texts)
    ends = np.cumsum(lengths)
    seen = np.zeros(1 << 20, dtype=bool)
    if known is not None:
        seen[known >> np.uint64(44)] = True
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + _RUN_BYTES, side="right")))
        bounds = np.cumsum(lengths[begin:end] + 1)
        rows, hashes, words = [], [], None
        for starts, found in _beginnings(joined_bytes(texts[begin:end])):
            if words is None:
                words = np.bincount(np.searchsorted(bounds, starts, side="right"), minlength=end - begin)
            if known is not None:
                maybe = np.flatnonzero(seen[found >> np.uint64(44)])
                at = np.minimum(np.searchsorted(known, found[maybe]), len(known) - 1)
                maybe = maybe[known[at] == found[maybe]]
                starts, found = starts[maybe], found[maybe]
            rows.append(np.searchsorted(bounds, starts, side="right"))
            hashes.append(found)
        row, found = np.concatenate(rows), np.concatenate(hashes)
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (found[1:] != found[:-1]))) if len(row) else [])
        yield words, row[new], found[new], np.diff(np.append(new, len(row)))
        begin = end


@dataclass
class ToxicityModel:
    """Word beginnings in ascending order of their hashes, and a weight for each and each share of the text."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def votes(self, texts: pa.Array) -> np.ndarray:
        """For each text, word and share: whether the word makes up that share of the text."""
        parts = []
        for words, row, found, count in _counted(texts, self.words):
            part = np.zeros((len(words), len(self.words), len(SHARES)), dtype=bool)
            part[row, np.searchsorted(self.words, found)] = count[:, None] > np.array(SHARES) * words[row, None]
            parts.append(part)
        return np.concatenate(parts) if parts else np.zeros((0, len(self.words), len(SHARES)), dtype=bool)

    def scores(self, texts: pa.Array) -> np.ndarray:
        parts = [np.zeros(0)]
        for words, row, found, count in _counted(texts, self.words):
            loud = count[:, None] > np.array(SHARES) * words[row, None]
            gain = (self.weights[np.searchsorted(self.words, found)] * loud).sum(1)
            parts.append(self.bias + np.bincount(row, weights=gain, minlength=len(words)))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(parts), -30, 30)))


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """A model from labelled texts; with no labels of either kind, the lexicon alone decides."""
    lexicon = np.sort(_word_hashes(LEXICON))
    if labels.sum() < 5 or (1 - labels).sum() < 5:
        weights = np.zeros((len(lexicon), len(SHARES)))
        weights[:, 0] = 4.0
        return ToxicityModel(lexicon, weights, -2.0)
    toxic = np.flatnonzero(labels == 1)
    found, held = np.unique(np.concatenate([f for _, _, f, _ in _counted(texts.take(pa.array(toxic)), None)]), return_counts=True)
    words = np.union1d(found[held >= max(4, len(toxic) // 200)], lexicon)

    # how many documents of either label each word speaks up in, for each share
    sides = np.zeros((2, len(words), len(SHARES)))
    begin = 0
    for total, row, seen, count in _counted(texts, words):
        loud = count[:, None] > np.array(SHARES) * total[row, None]
        for side in (0, 1):
            own = labels[begin + row] == side
            np.add.at(sides[side], np.searchsorted(words, seen[own]), loud[own])
        begin += len(total)
    clean, hit = (sides[side] + 0.5 for side in (0, 1))
    clean, hit = clean / ((labels == 0).sum() + 1), hit / (len(toxic) + 1)
    gain = np.where(hit > 2 * clean, hit * np.log(hit / clean), 0)
    best = np.argsort(-gain.max(1), kind="stable")[:VOTERS]
    words = np.union1d(words[best[gain.max(1)[best] > 0]], lexicon)

    model = ToxicityModel(words, np.zeros((len(words), len(SHARES))), 0.0)
    spoke = model.votes(texts).reshape(len(texts), -1)
    often = np.flatnonzero(spoke.sum(0) >= 3)
    hit, clean = (spoke[labels == side][:, often].mean(0) for side in (1, 0))
    trusted = often[hit > 2 * clean]
    spoke = spoke[:, trusted]
    belief, _ = label_model(np.where(spoke, np.int8(1), np.int8(ABSTAIN)), labels, given=LABEL_TRUST)
    weights = fit_linear(spoke, belief)
    model.weights.reshape(-1)[trusted] = weights[:-1]
    model.bias = float(weights[-1])
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits on at most ``FIT_ROWS`` labelled documents that are not held out, chosen by a hash of their ids."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS)
    rows = docs.select("doc_id", "text").where(F.length("text") <= FIT_CHARS).join(F.broadcast(chosen), "doc_id") \
        .select("doc_id", "text", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(FIT_ROWS).toArrow().combine_chunks()
    texts = rows.column("text")
    texts = texts.chunk(0) if texts.num_chunks else pa.array([], pa.string())
    return fit(texts, rows.column("toxic").to_numpy().astype(np.int64))


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column("score", pa.array(model.value.scores(batch.column("text"))))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` with ``score``, from 0 to 1, higher for toxic texts; it depends on the text alone.

    Null and empty texts score as texts in which no voter speaks.  Each row is
    scored by itself, repeated or not, and texts of any length whole.  All columns
    are kept; one named ``score`` is replaced.
    """
    docs = docs.drop("score")
    known = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_score, model=known), schema_with(docs, "score", "double"))
