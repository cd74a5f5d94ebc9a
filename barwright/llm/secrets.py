"""Secrets in texts: named patterns, and random strings that a tokenizer gives away.

A byte-pair vocabulary spends few tokens on words and many on random
characters.  Long strings of letters and digits with few characters per token
are therefore reported too, once digests of known lengths and ordinary
identifiers are set aside.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.llm.common import schema_with

#: Kinds of findings in the order in which they are listed when they start together.
KINDS = ("assign", "access", "hex", "random")
#: Random strings have at least this many characters and at most so many per token.
RANDOM_LENGTH, CHARS_PER_TOKEN = 20, 2.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
#: Parts that each begin with capitals; a word of a name, in one case or of such parts, and its number.
_PARTS = r"(?:[a-z]{3,})?(?:[A-Z]{1,3}[a-z]{3,})+"
_NAMED = rf"(?>(?:{_PARTS}|[A-Z]?[a-z]+|[A-Z]+)(?![A-Za-z])[0-9]{{0,4}}|[0-9]{{1,4}}(?![A-Za-z0-9]))"
_KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"    # digests
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"                                               # UUIDs
    r"|[0-9+/_=-]+|(?i:abcdefghijklmnopqrstuvwxyz)+"                                                        # numbers, alphabets
    rf"|{_PARTS}|[+/_=-]*{_NAMED}(?:[+/_=-]+{_NAMED})++[+/_=-]*")                                           # names, paths
#: Strings of letters only are random if they hold at least so many different ones; sequences and numerals hold few.
DIFFERENT_LETTERS = 8

#: What a text must hold for a kind to occur in it; read by a linear-time matcher over whole columns.
_HINTS = {"assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=]""", "access": "AKIA[A-Z0-9]",
          "hex": "[0-9a-f]{32}", "random": "[A-Za-z0-9+/_=-]{20}"}

#: Splits text into pieces before tokens are formed.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, ranks: str, kinds: tuple[str, ...] = KINDS) -> list[tuple[int, str, int, int]]:
    """``(start, kind, end, start of the secret itself)`` by start and kind; ``ranks`` is a tiktoken file."""
    found = []
    if "assign" in kinds:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "access" in kinds:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if "hex" in kinds:
        found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    if "random" in kinds:
        named, place, reach = sorted((start, end) for start, _, end, _ in found), 0, 0
        for m in _STRING.finditer(text):
            while place < len(named) and named[place][0] < m.end():
                reach = max(reach, named[place][1])
                place += 1
            if reach > m.start() or _KNOWN.fullmatch(m[0]):
                continue
            if len(set(m[0].lower())) < DIFFERENT_LETTERS and not any(c.isdigit() for c in m[0]):
                continue
            if len(m[0]) <= CHARS_PER_TOKEN * len(_encoding(ranks).encode_ordinary(m[0])):
                found.append((m.start(), 3, m.end(), m.start()))
    return [(start, KINDS[kind], end, value) for start, kind, end, value in sorted(found)]


def masked(text: str, findings: list[tuple[int, str, int, int]], mark: str) -> str:
    """The text with the value of every finding replaced by ``mark``; values that overlap are one."""
    parts, at = [], 0
    for _, _, end, value in findings:
        if end > at:
            parts += [text[at:max(at, value)], mark]
            at = end
    return "".join([*parts, text[at:]])


def _scan(batches: Iterator[pa.RecordBatch], ranks: str, mark: str | None) -> Iterator[pa.RecordBatch]:
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int32())])
    for batch in batches:
        texts = batch.column("text")
        hints = {kind: pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_pylist() for kind, pattern in _HINTS.items()}
        rows, changed = [], {}
        for i, flags in enumerate(zip(*hints.values())):
            kinds = tuple(kind for kind, flag in zip(hints, flags) if flag)
            found = find_secrets(texts[i].as_py(), ranks, kinds) if kinds else []
            rows.append([{"kind": k, "start": s, "end": e, "value": v} for s, k, e, v in found])
            if found and mark is not None:
                changed[i] = masked(texts[i].as_py(), found, mark)
        if changed:
            here = np.zeros(len(texts), dtype=bool)
            here[list(changed)] = True
            batch = batch.set_column(batch.schema.get_field_index("text"), "text",
                                     pc.replace_with_mask(texts, pa.array(here), pa.array(list(changed.values()), texts.type)))
        yield batch.append_column("findings", pa.array(rows, pa.list_(item)))


def scan(docs: DataFrame, ranks: str, mark: str | None = None) -> DataFrame:
    """The rows of ``docs`` with ``findings``: an array of kind, start, end and start of the secret's value.

    With ``mark``, it takes the place of every secret's value in ``text``, whose
    findings keep their places in the given text.  Positions count code points,
    ends are exclusive.  Null and empty texts have no findings; each row is read
    by itself, repeated or not, and texts of any length are read whole.  All
    columns are kept; one named ``findings`` is replaced.
    """
    docs = docs.drop("findings")
    schema = schema_with(docs, "findings", "array<struct<kind:string,start:int,end:int,value:int>>")
    return docs.mapInArrow(partial(_scan, ranks=ranks, mark=mark), schema)


def listed(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
