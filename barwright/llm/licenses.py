"""License notices in texts, recognised by what templates of their wordings save in compression.

Around each word that may name a license, the block of text is compressed with
the wordings of every license it may name as a raw zstandard dictionary.  The
templates are ranked by how much smaller the block becomes, and the first whose
wording differs in few words, none of them a name or version, is the notice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

_LEADS = ("under", "licensed under", "released under", "distributed under", "available under", "under the terms of",
          "subject to the terms of", "governed by", "under either of")
#: What joins a license to the one named before it.
_JOINS = ("and", "or", "and the", "or the", "and under the", "or under the")


def _granted(*names: str, leads: tuple[str, ...] = _LEADS) -> tuple[str, ...]:
    """The usual ways to put a text under a license of these names."""
    return (*(f"{lead}{article} {name}" for lead in leads for article in ("", " the", " a", " an") for name in names),
            *(f"{lead} {name}" for lead in ("license", "spdx-license-identifier", *_JOINS) for name in names))


def _gnu(kind: str, short: str, *versions: str) -> tuple[str, ...]:
    """Wordings of a GNU license, of any version if none is given."""
    full = f"GNU {kind}General Public License"
    published = f"under the terms of the {full} as published by the Free Software Foundation"
    if not versions:
        return (*_granted(full, f"GNU {short}", f"{short} License", short), published)
    names = [name for v in versions for name in (
        f"{full}, version {v}", f"{full} v{v}", f"{full} {v}", f"version {v} of the {full}", f"GNU {short} version {v}", f"GNU {short} v{v}",
        f"GNU {short}v{v}", f"{short} version {v}", f"{short} v{v}", f"{short}v{v}", f"{short} {v}", f"{short}-{v}", f"{short}-{v}-only",
        f"{short}-{v}-or-later")]
    return (*_granted(*names), *(f"{published}, either version {v} of the License" for v in versions))


def _commons(short: str, full: str) -> dict[str, tuple[str, ...]]:
    """Wordings of a Creative Commons license by version."""
    out = {}
    for version, ported in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        name = f"Creative Commons {full} {version}"
        out[f"CC-{short}-{version}"] = _granted(f"CC {short} {version}", f"CC-{short} {version}", f"CC-{short}-{version}", name,
                                                f"{name} License", f"{name} {ported}", f"{name} {ported} License")
    return out


_BSD = "redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_TWO = (f"{_BSD}: redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            "disclaimer in the documentation and/or other materials provided with the distribution")
_BSD_THREE = (f"{_BSD_TWO}. neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission")


#: Wordings by license.  Capitals and digits mark the names and versions that must be there.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero ", "AGPL", "3", "3.0"),
    "Apache-2.0": _granted("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0",
                           "Apache-2.0 License", "Apache-2.0"),
    "BSD": (*_granted("BSD License", "BSD-style License"), _BSD),
    "BSD-2-Clause": (*_granted("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License", "BSD-2-Clause", "simplified BSD License"), _BSD_TWO),
    "BSD-3-Clause": (*_granted("BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License", "BSD-3-Clause", "new BSD License"), _BSD_THREE),
    "BSL-1.0": _granted("Boost Software License, version 1.0", "Boost Software License 1.0", "Boost Software License", "BSL-1.0"),
    "CC0-1.0": _granted("CC0 1.0 Universal", "CC0 1.0", "CC0-1.0", "CC0", "Creative Commons Zero License"),
    **_commons("BY", "Attribution"),
    **_commons("BY-NC", "Attribution-NonCommercial"),
    **_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_commons("BY-ND", "Attribution-NoDerivatives"),
    **_commons("BY-SA", "Attribution-ShareAlike"),
    "EPL-1.0": _granted("Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "EPL 1.0", "EPL-1.0"),
    "EPL-2.0": _granted("Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, version 2.0", "EPL 2.0", "EPL-2.0"),
    "GPL": _gnu("", "GPL"),
    "GPL-2.0": _gnu("", "GPL", "2", "2.0"),
    "GPL-3.0": _gnu("", "GPL", "3", "3.0"),
    "ISC": (*_granted("ISC License"), *_granted("ISC", leads=_LEADS[1:]),
            "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL": _gnu("Lesser ", "LGPL"),
    "LGPL-2.1": _gnu("Lesser ", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser ", "LGPL", "3", "3.0"),
    "MIT": (*_granted("MIT License"), *_granted("MIT", leads=_LEADS[1:]), "MIT License copyright"),
    "MIT-text": "permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": _granted("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0",
                        "Mozilla Public License v2.0", "MPL 2.0", "MPL-2.0"),
    "Unlicense": (*_granted("Unlicense"), "this is free and unencumbered software released into the public domain"),
    "reserved": "all rights reserved",
}
#: Effort of the compressor (below 12 it misses long matches), and bytes by which two templates must differ to be told apart by it; the wording decides between closer ones.
LEVEL, ALIKE = 12, 4
#: Share of a template's words that may differ, names and versions aside.
DIFFERENT_WORDS = 0.15

_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
#: Words that name no license though they are written with a capital.
_GENERAL = {"license", "version"}


def _words(text: str) -> list[str]:
    return "\n".join(_WORD.findall(text)).lower().replace("licence", "license").split("\n")


class Template:
    """One wording of a license; one that begins with "and" or "or" counts only right after another notice."""

    def __init__(self, license: str, text: str):
        self.license, self.text, self.words = license, text, _words(text)
        named = [w.lower() for w in _WORD.findall(text) if w != w.lower() or any(c.isdigit() for c in w)]
        # a wording without names is known by its longest word
        self.telling = [w for w in named if w not in _GENERAL] or [max(self.words, key=len)]
        self.anchor = next((w for w in self.telling if not w[0].isdigit()), self.telling[0])
        self.place = self.words.index(self.anchor)
        self.joined = self.words[0] in ("and", "or")
        self.edits = 0 if self.joined else int(DIFFERENT_WORDS * len(self.words))
        #: Wordings of the same name differ only in what leads to it.
        self.name = text[text.index(next(w for w in _WORD.findall(text) if w.lower() == named[0])):].lower() if named else text
        self.pairs = {pair for pair in zip(self.words, self.words[1:]) if set(pair) <= set(self.telling)}

    def match(self, words: list[str], at: int) -> tuple[int, int, int] | None:
        """First word, end and differing words of the template around its anchor, which is word ``at``."""
        first = at - self.place
        if first >= 0 and words[first:first + len(self.words)] == self.words:
            return first, first + len(self.words), 0
        begin = max(0, first - self.edits)
        near = words[begin:first + len(self.words) + self.edits]
        if not self.edits or len(set(self.words).difference(near)) > self.edits:
            return None
        cost = [(0, j) for j in range(len(near) + 1)]
        for i, wanted in enumerate(self.words, 1):
            row = [(i, 0)]
            for j, word in enumerate(near, 1):
                row.append(min((cost[j - 1][0] + (word != wanted), cost[j - 1][1]), (cost[j][0] + 1, cost[j][1]), (row[-1][0] + 1, row[-1][1])))
            cost = row
        (edits, start), end = min((c, j) for j, c in enumerate(cost))
        found = near[start:end]
        # the first word tells a notice from a mere mention
        if edits > self.edits or found[:1] != self.words[:1] or not set(self.telling) <= set(found) or not self.pairs <= set(zip(found, found[1:])):
            return None
        return begin + start, begin + end, edits


class Name:
    """All wordings that put a text under a license by one of its names, and a compressor that knows them."""

    def __init__(self, templates: list[Template]):
        self.templates, self.license = templates, templates[0].license
        #: Names and versions that every one of them holds.
        self.telling = set.intersection(*(set(t.telling) for t in templates))
        words = zstandard.ZstdCompressionDict("\n".join(w for t in templates for w in t.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(dict_data=words)


class Notice(NamedTuple):
    """A template confirmed at words ``first`` to ``end``, and the bytes that its name saved there."""

    saved: int
    template: Template
    first: int
    end: int
    edits: int

    def rank(self) -> tuple[int, int, int, int]:
        return -self.saved, self.edits - len(self.template.words), self.edits, self.first


class Notices:
    """Templates by the words that they are found by."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        named: dict[str, dict[tuple[str, str], list[Template]]] = defaultdict(lambda: defaultdict(list))
        for license, text in templates:
            template = Template(license, text)
            named[template.anchor][license, template.name].append(template)
        self.names = {anchor: [Name(group) for group in groups.values()] for anchor, groups in named.items()}
        every = {anchor: [t for name in names for t in name.templates] for anchor, names in self.names.items()}
        #: Words before and after an anchor that its templates may reach.
        self.reach = {anchor: (max(t.place + t.edits for t in ts), max(len(t.words) - t.place + t.edits for t in ts)) for anchor, ts in every.items()}
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.ranked = lru_cache(maxsize=4096)(self._ranked)
        anchors = "|".join(re.escape(a).replace("license", "licen[cs]e") for a in sorted(self.names))
        #: What a text with a notice holds; read by a linear-time matcher over whole columns.
        self.hints = f"(?i)(?:^|[^0-9a-z])(?:{anchors})(?:[^0-9a-z]|$)"

    def _ranked(self, block: str, at: int) -> list[Notice]:
        """Notices around word ``at`` of a block: those of the name that saves most bytes among all whose wording is there."""
        data, words = block.encode("utf-8", "replace"), block.split("\n")
        size, present = len(self.plain.compress(data)), set(words)
        found: list[Notice] = []
        sizes = [(size - len(name.compressor.compress(data)), name) for name in self.names[words[at]] if name.telling <= present]
        for saved, name in sorted(sizes, key=lambda x: -x[0]):
            best = max((n.saved for n in found if not n.template.joined), default=saved)
            # other names of a license found are looked at too, for the wording that differs least
            if saved <= 0 or saved < best - ALIKE and name.license not in {n.template.license for n in found}:
                continue
            found += [Notice(max(saved, best), t, *match) for t in name.templates if (match := t.match(words, at))]
        return found

    def find(self, text: str) -> list[tuple[str, int, int, int]]:
        """``(license, start, end, differing words)`` of every notice, in the text's order."""
        words = _words(text)
        near = []
        for at, word in enumerate(words):
            if word in self.names:
                before, after = self.reach[word]
                begin = max(0, at - before)
                near += [n._replace(first=n.first + begin, end=n.end + begin)
                         for n in self.ranked("\n".join(words[begin:at + after]), at - begin)]
        notices, ends = [], set()
        for notice in sorted(near, key=lambda n: n.first):
            if not notice.template.joined or notice.first in ends:
                notices.append(notice)
                ends.add(notice.end)
        found, taken = [], bytearray(len(words))
        for notice in sorted(notices, key=Notice.rank):
            if not any(taken[notice.first:notice.end]):
                taken[notice.first:notice.end] = b"\1" * (notice.end - notice.first)
                found.append(notice)
        # another wording of the same license may fit the same words better
        edits = {(n.template.license, n.first, n.end): n.edits for n in sorted(notices, key=lambda n: -n.edits)}
        places = [m.span() for m in _WORD.finditer(text)] if found else []
        return [(n.template.license, places[n.first][0], places[n.end - 1][1], edits[n.template.license, n.first, n.end])
                for n in sorted(found, key=lambda n: n.first)]


def wordings(templates: Mapping[str, str | Iterable[str]]) -> tuple[tuple[str, str], ...]:
    """License and text of every template."""
    return tuple((name, text) for name, texts in sorted(templates.items()) for text in ([texts] if isinstance(texts, str) else texts))


@lru_cache(maxsize=2)
def _notices(templates: tuple[tuple[str, str], ...]) -> Notices:
    return Notices(templates)


def _scan(batches: Iterator[pa.RecordBatch], templates: tuple[tuple[str, str], ...]) -> Iterator[pa.RecordBatch]:
    names = ["license", "start", "end", "different_words"]
    notices = _notices(templates)
    for batch in batches:
        hinted = pc.fill_null(pc.match_substring_regex(batch.column("text"), notices.hints), False)
        batch = batch.filter(hinted)
        found = [(i, *notice) for i, text in enumerate(batch.column("text")) for notice in notices.find(text.as_py())]
        which, *columns = zip(*found) if found else ((),) * 5
        types = [pa.string(), pa.int32(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(which, pa.int64())),
                                          *(pa.array(c, t) for c, t in zip(columns, types))], ["doc_id", *names])


def license_notices(docs: DataFrame, templates: Mapping[str, str | Iterable[str]] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``license``, ``start``, ``end`` and ``different_words``: one row per notice found.

    Positions count characters.  Documents without notices give no rows, nor do
    null and empty texts; repeated rows give repeated notices; texts of any
    length are read whole; other columns are ignored.  ``templates`` holds one or more wordings by license; their
    capitalised words and those with digits must be in a notice.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, templates=wordings(templates)),
        "doc_id bigint, license string, start int, end int, different_words int")
