"""Byte-level BPE: texts to token ids with character offsets, and ids back to bytes.

The ``tokenizers`` library merges the bytes of each piece of text; a byte-level
vocabulary spells every byte as one printable character, so pieces are mapped
to those characters first and ids are mapped back through the same table.
Most pieces occur many times, so each distinct piece of a run of rows is
merged once and its ids are gathered for all its places.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: Characters of text that are split at once, and distinct pieces whose ids are remembered.
RUN_CHARS, KNOWN_PIECES = 1 << 20, 1 << 17

#: No letter or number lies beyond this code point.
_LAST_LETTER = 0x3FFFF

_LETTER, _NUMBER, _SPACE, _OTHER, _END = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Letter, number, white space or other for every code point; the last entry ends a text."""
    kinds = np.full(sys.maxunicode + 2, _OTHER, dtype=np.uint8)
    unknown = []
    for code in range(_LAST_LETTER + 1):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            kinds[code] = _LETTER if category[0] == "L" else _NUMBER
        elif category == "Cn":
            unknown.append(chr(code))
    # characters newer than Python's tables: the tokenizer's own patterns know them
    for kind, pattern in ((_LETTER, r"\P{L}+"), (_NUMBER, r"\P{N}+")):
        for run, _ in Split(Regex(pattern), "removed").pre_tokenize_str("".join(unknown)):
            kinds[[ord(c) for c in run]] = kind
    kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _SPACE
    kinds[-1] = _END
    return kinds


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Where the pieces of texts begin; each text in ``codes`` ends with the code after the last character.

    Pieces are English contractions, runs of letters, of numbers or of other
    characters, each with one space before it, and runs of white space.  The
    code that ends a text is a piece of its own.
    """
    kinds = _classes()[codes]
    start = np.ones(len(codes), dtype=bool)
    start[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == _END)
    visible = np.flatnonzero(start & (kinds != _SPACE) & (kinds != _END))
    after = visible[(visible > 0)]
    after = after[kinds[after - 1] == _SPACE]
    start[after - 1] = True                          # a run of white space leaves its last character to the next piece
    start[after[codes[after - 1] == 0x20]] = False   # which takes it in if it is a space
    marks = np.flatnonzero((codes[:-1] == 0x27) & start[:-1] & (kinds[1:] == _LETTER))
    for i in marks:
        rest = "".join(map(chr, codes[i + 1:i + 3][kinds[i + 1:i + 3] == _LETTER]))
        found = next((c for c in _CONTRACTIONS if rest.startswith(c)), None)
        if found:
            start[i + 1] = False
            start[i + 1 + len(found)] = True
    return np.flatnonzero(start)


class ByteLevelBpe:
    """Encodes and decodes whole Arrow arrays with a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(path)
        self._model = tokenizer.model
        characters = byte_characters()
        self._to_characters = {b: c for b, c in enumerate(characters)}
        back = {c: b for b, c in enumerate(characters)}
        vocabulary = sorted((i, token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items())
        spelled = [b""] * (vocabulary[-1][0] + 1)
        for i, token in vocabulary:
            spelled[i] = bytes(back[c] for c in token) if all(c in back for c in token) else token.encode()
        self._bytes = pa.array(spelled, pa.large_binary())
        self._lengths = np.array([len(x) for x in spelled])
        self._forget()

    def _forget(self) -> None:
        """Empties the table of known pieces: the place of each, and the ids of all, one after another."""
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("i"), array("q", [0])

    def _merge(self, pieces: list[str]) -> np.ndarray:
        """The places of pieces in the table, to which new ones are added."""
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        known = self._known
        for piece in pieces:
            if piece not in known:
                known[piece] = len(known)
                spelled = piece.encode().decode("latin-1").translate(self._to_characters)
                self._ids.extend([t.id for t in self._model.tokenize(spelled)])
                self._ends.append(len(self._ids))
        return np.array([known[p] for p in pieces], dtype=np.int64)

    def _run(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens per text, ids, and the bytes of UTF-8 that begin a character (texts end with a zero byte)."""
        data = "\0".join([*texts, ""]).encode()
        codes = np.frombuffer(data.decode().encode("utf-32-le"), dtype=np.uint32).copy()
        first_byte = np.flatnonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes[ends] = sys.maxunicode + 1
        starts = piece_starts(codes)
        pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(np.append(first_byte[starts], len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        real = codes[starts] <= sys.maxunicode
        place = self._merge(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()[real]]
        stops = np.frombuffer(self._ends, dtype=np.int64)
        begin, count = stops[place], stops[place + 1] - stops[place]
        total = np.cumsum(count)
        at = np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + count, count)
        ids = np.frombuffer(self._ids, dtype=np.int32)[at] if len(at) else np.zeros(0, dtype=np.int32)
        counts = np.bincount(np.searchsorted(ends, starts[real]), weights=count, minlength=len(texts))
        return counts.astype(np.int64), ids, first_byte

    def encode(self, texts: pa.Array, offsets: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
        """For runs of rows: tokens per row, ids, and with ``offsets`` the characters each token covers.

        A token that holds part of a character covers the whole character.
        """
        rows, size = [], 0
        for text in [*texts, None]:
            if text is None or size > RUN_CHARS:
                if rows:
                    counts, ids, first_byte = self._run(rows)
                    yield counts, ids, self._spans(rows, counts, ids, first_byte) if offsets else None
                rows, size = [], 0
            if text is not None:
                rows.append(text.as_py() or "")
                size += len(rows[-1])

    def _spans(self, rows: list[str], counts: np.ndarray, ids: np.ndarray, first_byte: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(rows)), counts)
        stop = np.cumsum(self._lengths[ids]) + row     # a zero byte ends every text
        start = stop - self._lengths[ids]
        text_start = np.concatenate(([0], np.cumsum([len(t) + 1 for t in rows])))[row]
        return np.stack([np.searchsorted(first_byte, start, side="right") - 1 - text_start,
                         np.searchsorted(first_byte, stop, side="left") - text_start], 1).astype(np.int32)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each row's list of ids spells; a null row stays null."""
        flat = ids.flatten()
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        sizes = np.concatenate(([0], np.cumsum(self._lengths[flat.to_numpy(zero_copy_only=False)])))
        cuts = sizes[np.concatenate(([0], np.cumsum(counts)))]
        spelled = self._bytes.take(flat)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(cuts.astype(np.int64)), spelled.buffers()[2] or pa.py_buffer(b"")]).cast(pa.binary())


@lru_cache(maxsize=2)
def _codec(path: str) -> ByteLevelBpe:
    return ByteLevelBpe(path)


def _encode(batches: Iterator[pa.RecordBatch], path: str, offsets: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = 0
        for counts, ids, spans in _codec(path).encode(batch.column("text"), offsets):
            ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
            rows = batch.slice(begin, len(counts))
            columns = [rows.column(c) for c in rows.schema.names if c != "text"] + [pa.ListArray.from_arrays(ends, pa.array(ids))]
            if offsets:
                columns += [pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(spans[:, k]))) for k in (0, 1)]
            names = [c for c in rows.schema.names if c != "text"] + ["ids", "starts", "ends"][:3 if offsets else 1]
            yield pa.RecordBatch.from_arrays(columns, names)
            begin += len(counts)


def encode(docs: DataFrame, vocabulary: str, offsets: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each row's whole text; ``vocabulary`` is a ``tokenizers`` file.

    With ``offsets`` also ``starts`` and ``ends``: the characters each token
    covers.  A null or empty text has no tokens; special tokens are ordinary
    text.  Repeated rows and null ids pass through; other columns are ignored.
    """
    schema = "doc_id bigint, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, path=vocabulary, offsets=offsets), schema)


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        step = max(1, len(batch) * (1 << 20) // max(1, batch.nbytes))
        for begin in range(0, len(batch), step):
            rows = batch.slice(begin, step)
            yield pa.RecordBatch.from_arrays([*rows.columns, _codec(path).decode(rows.column("ids"))],
                                             [*rows.schema.names, "bytes"])


def decode(tokens: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids`` as given, and ``bytes``, the text that the ids spell.

    Bytes are returned, not a string: ids cut from a longer list may begin or
    end within a character.
    """
    return tokens.select("doc_id", "ids").mapInArrow(partial(_decode, path=vocabulary),
                                                     "doc_id bigint, ids array<int>, bytes binary")
