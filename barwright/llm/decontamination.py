"""Documents that hold passages of a benchmark, in spite of small edits.

Every stretch of a benchmark item that has the length of a passage is looked
for, whatever character it starts at.  By the q-gram lemma, a
place in a document that differs from a passage of ``m`` characters by at most
``e`` edits shares at least ``m + 1 - q * (e + 1)`` q-grams with it, all on
diagonals that differ by ``e`` at most.  Shared q-grams are therefore counted
in overlapping bands of diagonals, and only places that reach the bound are
verified by a banded alignment, unless all their q-grams follow one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters per q-gram and per passage; edits allowed in a passage.
GRAM, PASSAGE, EDITS = 12, 96, 6
#: Characters of a benchmark that are searched for at once; larger ones take several passes.
BLOCK_CHARS = 4_000_000
#: Characters of documents handled at once.
RUN_CHARS = 1 << 20
#: Passages aligned at once.
ALIGNED = 1 << 14

#: Longest pattern whose repetitions count once.
PERIODS = 4

_FILTER_BITS = 22


def _fold_table() -> np.ndarray:
    """Lower case for characters whose lower case is one character, a space for white space; 0 ends a text."""
    codes = np.arange(0x10000, dtype=np.uint32)
    for code in range(1, 0x10000):
        if not 0xD800 <= code < 0xE000:
            lower = chr(code).lower()
            codes[code] = 0x20 if chr(code).isspace() else ord(lower) if len(lower) == 1 else code
    return codes


_FOLD = _fold_table()


def _codes(texts: list[str]) -> np.ndarray:
    """Folded code points of all texts, a 0 after each."""
    data = "\0".join([*(t.replace("\0", " ") for t in texts), ""]).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(data, dtype=np.uint32)
    return np.where(codes < 0x10000, _FOLD[np.minimum(codes, 0xFFFF)], codes)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A hash of the q-gram that starts at each place."""
    base = 0x9E3779B97F4A7C15
    one = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    two = one[:-1] * np.uint64(base) + one[1:]
    four = two[:-2] * np.uint64(base ** 2 % (1 << 64)) + two[2:]
    twelve = four[:-8] * np.uint64(base ** 8 % (1 << 64)) + four[4:-4] * np.uint64(base ** 4 % (1 << 64)) + four[8:]
    return twelve ^ (twelve >> np.uint64(32))


def _unrepeated(codes: np.ndarray) -> np.ndarray:
    """Places of ``codes`` without what only repeats the 1 to ``PERIODS`` characters before it.

    Of a run such as a ruled line, one q-gram per character of its period is
    left.  All q-grams of longer runs would meet all those of every other run.
    """
    kept = np.arange(len(codes))
    for period in range(1, PERIODS + 1):
        now = codes[kept]
        again = np.zeros(len(now) + 1, dtype=np.int8)
        again[period:-1] = (now[period:] == now[:-period]) & (now[period:] != 0)
        edges = np.diff(again, prepend=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        # whole periods go, so that what follows the run keeps its distance to the pattern
        excess = (end - begin - (GRAM - 1)) // period * period
        begin, excess = begin[excess > 0], excess[excess > 0]
        if len(begin):
            gone = np.zeros(len(now), dtype=bool)
            gone[_spread(begin, excess)] = True
            kept = kept[~gone]
    return kept


def _spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` successive numbers from each ``begin`` on."""
    total = np.cumsum(count)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + count, count)


class Passages:
    """Benchmark items, one after the other, and an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        folded = ((item, _codes([text.strip()])[:-1]) for item, text in items)
        # what is left of an item that is nothing but a repeated pattern tells no document apart
        texts = [(item, short) for item, codes in folded
                 if len(short := codes[_unrepeated(codes)]) >= (GRAM if len(short) == len(codes) else 2 * GRAM)]
        self.items = np.array([item for item, _ in texts], dtype=np.int64)
        self.codes = np.concatenate([np.zeros(0, np.uint32), *(t for _, t in texts)]).astype(np.int64)
        sizes = np.array([len(t) for _, t in texts], dtype=np.int64)
        self.first = np.cumsum(sizes) - sizes
        self.lengths = np.minimum(sizes, PASSAGE)
        self.last = self.first + sizes - self.lengths       # where an item's last passage starts
        # a passage too short for the full budget gets the share that leaves the bound above zero
        self.edits = np.clip((self.lengths + 1) // GRAM - 2, 0, self.lengths * EDITS // PASSAGE)
        self.bounds = self.lengths + 1 - GRAM * (self.edits + 1)
        hashes = np.concatenate([np.zeros(0, np.uint64), *(_grams(t) for _, t in texts)])
        owner = np.repeat(np.arange(len(texts)), sizes - GRAM + 1)
        place = _spread(self.first, sizes - GRAM + 1)
        order = np.argsort(hashes, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.begin = np.unique(hashes[order], return_index=True)
        self.count = np.diff(np.append(self.begin, len(hashes)))
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(grams: np.ndarray) -> np.ndarray:
        return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)

    def hits(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, place in the items and place in ``codes`` of every shared q-gram."""
        grams = _grams(codes)
        at = np.flatnonzero(self.filter[self._slot(grams)])
        found = np.searchsorted(self.grams, grams[at])
        found[found == len(self.grams)] = 0
        same = self.grams[found] == grams[at]
        at, found = at[same], found[same]
        entry = _spread(self.begin[found], self.count[found])
        return self.owner[entry], self.place[entry], np.repeat(at, self.count[found])

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Item, passage's start in the items, start and end in ``codes`` and edits of every passage found."""
        owner, place, where = self.hits(codes)
        if not len(owner):
            return (owner,) * 5
        width, stride = EDITS + 1, len(self.codes) + PASSAGE
        diagonal = where - place + stride

        # verbatim: the q-grams of a whole passage follow one another on a diagonal
        key = diagonal * stride + place
        order = np.argsort(key)
        begin = np.flatnonzero(np.diff(key[order], prepend=-2) != 1)
        count = np.diff(np.append(begin, len(order))) - (self.lengths[owner[order[begin]]] - GRAM)
        begin, count = order[begin[count > 0]], count[count > 0]
        exact, start = np.repeat(owner[begin], count), _spread(place[begin], count)
        at = _spread(where[begin], count)
        low = np.repeat(diagonal[begin] // width, count)
        known = np.concatenate((low, low - 1)) * stride + np.tile(start, 2)

        # a band is two widths wide, so any e + 1 neighbours share one
        low = diagonal // width
        key = np.concatenate((low, low - 1)) * stride + np.tile(place, 2)
        order = np.argsort(key)
        key, item = key[order], np.tile(owner, 2)[order]
        ahead = np.arange(len(key)) + self.bounds[item] - 1
        inside = ahead < len(key)
        ahead[~inside] = 0
        enough = np.flatnonzero(inside & (item[ahead] == item) & (key[ahead] - key <= self.lengths[item] - GRAM))
        item, band = item[enough], key[enough] // stride
        least = np.maximum(key[ahead[enough]] + GRAM - self.lengths[item], band * stride + self.first[item])
        most = np.minimum(key[enough], band * stride + self.last[item])
        least = np.maximum(least, np.concatenate(([0], np.maximum.accumulate(most)[:-1] + 1))[:len(most)])
        count = np.maximum(most - least + 1, 0)
        item, near = np.repeat(item, count), _spread(least, count)
        fresh = ~np.isin(near, known)
        item, (band, place) = item[fresh], np.divmod(near[fresh], stride)
        parts = [(exact, start, at, at + self.lengths[exact], np.zeros(len(exact), np.int64))]
        for i in range(0, len(item), ALIGNED):
            one, begin = item[i:i + ALIGNED], place[i:i + ALIGNED]
            edits, end = self.align(codes, one, begin, band[i:i + ALIGNED] * width - stride + begin)
            good = edits <= self.edits[one]
            parts.append((one[good], begin[good], end[good] - self.lengths[one[good]], end[good], edits[good]))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def align(self, codes: np.ndarray, owner: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least edits between each passage and the text from about ``first`` on, and where that text ends."""
        span = 2 * (EDITS + 1) + 2 * EDITS
        across = np.arange(span)
        cost = np.zeros((len(owner), span), dtype=np.int64)
        best, end = np.zeros(len(owner), dtype=np.int64), np.zeros(len(owner), dtype=np.int64)
        first = first - EDITS
        for i in range(PASSAGE):
            at = first[:, None] + i + across
            inside = (at >= 0) & (at < len(codes))
            letters = np.where(inside, codes[np.clip(at, 0, len(codes) - 1)], 0)
            step = cost + (letters != self.codes[np.minimum(start + i, len(self.codes) - 1)][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - across, axis=1) + across
            done = self.lengths[owner] == i + 1
            if done.any():
                best[done] = cost[done].min(axis=1)
                end[done] = (first[done] + i + 1) + cost[done].argmin(axis=1)
        return best, end


def _search(batches: Iterator[pa.RecordBatch], passages) -> Iterator[pa.RecordBatch]:
    index: Passages = passages.value
    for batch in batches:
        found: list[tuple[int, int, int, int, int, int]] = []
        rows, size = [], 0
        for i, text in enumerate([*batch.column("text"), None]):
            if text is None or size > RUN_CHARS:
                if rows:
                    ends = np.cumsum([len(t) + 1 for _, t in rows])
                    codes = _codes([t for _, t in rows])
                    kept = _unrepeated(codes)
                    owner, passage, start, stop, edits = index.find(codes[kept])
                    start, stop = kept[np.maximum(start, 0)], kept[stop - 1] + 1
                    row = np.searchsorted(ends, stop - 1, side="right")
                    item = index.items[owner]
                    order = np.lexsort((passage, item, row))
                    row, item, passage, start, stop, edits = (x[order] for x in (row, item, passage, start, stop, edits))
                    group = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=0) != 0))
                    if len(group):
                        offset = np.concatenate(([0], ends))[row]
                        new = np.diff(passage, prepend=-1) != 0
                        new[group] = True
                        found += zip([rows[k][0] for k in row[group]], item[group].tolist(),
                                     np.minimum.reduceat(np.maximum(start - offset, 0), group).tolist(),
                                     np.maximum.reduceat(stop - offset, group).tolist(),
                                     np.add.reduceat(new.astype(np.int64), group).tolist(), np.minimum.reduceat(edits, group).tolist())
                rows, size = [], 0
            if text is not None:
                value = text.as_py() or ""
                rows.append((i, value))
                size += len(value)
        which, item, start, stop, count, edits = zip(*found) if found else ((),) * 6
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(which, pa.int64())), batch.column("text_key").take(pa.array(which, pa.int64())),
             pa.array(item, pa.int64()), pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(count, pa.int64()),
             pa.array(edits, pa.int32())],
            ["doc_id", "text_key", "item_id", "start", "stop", "passages", "edits"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents hold benchmark passages: one row per document and item.

    ``start`` and ``stop`` bound the characters that match, ``passages`` counts
    the item's passages found and ``edits`` is the least number of edits among
    them; ``text_key`` is a hash of the text, which tells rows apart that
    repeat a ``doc_id``.  Case and kinds of white space don't count.  Documents
    without passages give no rows, nor do null and empty texts and items of
    fewer than 12 characters.  Of a run that repeats up to 4 characters, such as
    a ruled line, a few characters count, on either side; items that are nothing
    else give no rows.  Texts of any length
    are read whole.  Repeated items and rows count once; other columns are
    ignored, and an empty table of either kind gives no rows.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        passages = spark.sparkContext.broadcast(Passages([(r.item_id, r.text) for r in part]))
        found.append(texts.mapInArrow(partial(_search, passages=passages),
                                      "doc_id bigint, text_key bigint, item_id bigint, start int, stop int, passages bigint, edits int"))
    return reduce(DataFrame.unionByName, found).distinct().groupBy("doc_id", "text_key", "item_id").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"),
        F.sum("passages").alias("passages"), F.min("edits").alias("edits"))
