"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  A text's set holds the distinct
runs of ``width`` words; a text with fewer words has one shingle, the whole
sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text whose words are hashed at once, and bytes handled as one run of rows.
PIECE_BYTES, RUN_BYTES = 1 << 18, 1 << 22

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_WIDTH_SEED = 0xD6E8FEB86659FD93

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_WORD = np.ones(256, dtype=np.int8)
_WORD[[0x20, *range(0x09, 0x0E)]] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose results look random."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_FOLD]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def joined_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts, a space after each."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pa.concat_arrays([texts, pa.array([""], pa.large_string())])
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts),
                           pa.scalar(" ", pa.large_string()))
    start, end = np.frombuffer(whole.buffers()[1], dtype=np.int64)[whole.offset:whole.offset + 2]
    return np.frombuffer(whole.buffers()[2], dtype=np.uint8)[start:end]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


class Shingler:
    """Hashes the shingles of Arrow string arrays."""

    def __init__(self, width: int):
        self.width = width
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every word; the data ends with a blank."""
        starts, hashes, begin = [], [], 0
        while begin < len(data):
            end = min(len(data), begin + PIECE_BYTES)
            while end < len(data) and _WORD[data[end - 1]]:
                blanks = np.flatnonzero(_WORD[data[end:end + PIECE_BYTES]] == 0)
                end = end + int(blanks[0]) + 1 if len(blanks) else min(len(data), end + PIECE_BYTES)
            piece = data[begin:end]
            if len(self._up) < len(piece):
                self._up, self._down = _powers(_BASE, len(piece)), _powers(_INVERSE, len(piece))
            inside = np.zeros(len(piece) + 1, dtype=np.int8)
            inside[1:] = _WORD[piece]
            edges = np.diff(inside)
            first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            sums = _BYTE_CODES[piece]
            sums *= self._up[:len(piece)]
            np.cumsum(sums, out=sums)
            words = sums[last - 1]
            words[first > 0] -= sums[first[first > 0] - 1]
            words *= self._down[first]
            starts.append(first + begin)
            hashes.append(mix(words))
            begin = end
        return np.concatenate(starts), np.concatenate(hashes)

    def _run(self, texts: pa.Array, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, words = self._words(joined_bytes(texts))
        bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
        first = np.searchsorted(starts, bounds)             # first word of each row
        counts = np.diff(first)
        base, width = np.uint64(_BASE), self.width
        hashes = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width if len(hashes) else 0):
            hashes *= base
            hashes += words[k:k + len(hashes)]
        hashes = mix(hashes)
        sizes, parts = np.zeros(len(counts), dtype=np.int64), []
        for i in np.flatnonzero(counts):
            a, n = first[i], counts[i]
            if n < width:
                whole = np.uint64(0)
                with np.errstate(over="ignore"):
                    for word in words[a:a + n]:
                        whole = whole * base + word
                    one = mix(np.array([whole + np.uint64(_WIDTH_SEED) * np.uint64(n)]))
            else:
                one = hashes[a:a + n - width + 1]
                one.sort()
                if len(one) > 1:
                    new = one[1:] != one[:-1]
                    if not new.all():
                        one = one[np.concatenate(([True], new))]
            sizes[i] = len(one)
            parts.append(one)
        return sizes, np.concatenate(parts) if parts else np.zeros(0, np.uint64)

    def sets(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, sizes, hashes)`` for runs of consecutive rows.

        ``hashes`` holds the rows' distinct shingles one after another, each
        row's in ascending order; ``sizes`` says how many belong to each row.
        """
        lengths = byte_lengths(texts)
        ends = np.cumsum(lengths)
        begin = 0
        while begin < len(texts):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + RUN_BYTES, side="right")))
            yield begin, *self._run(texts[begin:end], lengths[begin:end])
            begin = end


def set_ids(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A 64-bit id of each row's set, whatever the order of its shingles; 0 for an empty set."""
    ids = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        begin = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        ids[full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(_WIDTH_SEED)), begin) + sizes[full].astype(np.uint64))
    return ids
