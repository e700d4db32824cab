"""Licence notices in texts, found by patience alignment.

Words that occur once in both the notice and the stretch of text are anchors.
The longest run of anchors in the same order in both holds; the gaps between
them are aligned in the same way. Coverage is the share of the notice's words
that got a partner. Words that name a licence or its version must all have one, and
of similar notices the one with the fewest words left over holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from loglens.llm.words import text_slices

_GNU = (
    ("GPL-2.0", "program", "GNU General Public License", "2"), ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("LGPL-2.0", "library", "GNU Library General Public License", "2"), ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
)
_CC = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_NO_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission. "
)
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF "
    "LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Notices of common public licences, by SPDX name; without a version where the notice states none.
NOTICES = (
    *((name, f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free "
       f"Software Foundation, either version {v} of the License, or (at your option) any later version.") for name, what, title, v in _GNU),
    *((name, f"This work is licensed under the {title}, version {v}.") for name, _, title, v in _GNU if name != "GPL-3.0"),
    ("LGPL", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _NO_NAMES + _BSD_END),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *((f"CC-BY{k}-4.0", f"Licensed under CC BY{k} 4.0.") for k in _CC if k != "-NC"),
    *((f"CC-BY{k}-4.0", f"This work is licensed under a Creative Commons Attribution{title} 4.0 International License.") for k, title in _CC.items() if k),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("All-Rights-Reserved", "All rights reserved."),
)
#: Words that tell licences apart.
NAMING = frozenset("mit apache mozilla gnu lesser affero creative cc nc sa nd noncommercial sharealike noderivatives 1 2 3 4".split())
_WORD = re.compile(r"\w+")
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() \t-]+)", re.IGNORECASE)
_NAME = re.compile(r"(?<![\w.+-])(?:WITH\s+[\w.+-]+|AND\b|OR\b|(\w[\w.+-]*))", re.IGNORECASE)
Pairs = list[tuple[int, int]]


def _rising(pairs: Pairs) -> Pairs:
    """The longest run of pairs that rises on both sides; pairs come in order of the first."""
    tops, piles, back = [], [], []
    for k, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [b], [k]
    out, k = [], piles[-1] if piles else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(a: list[str], b: list[str]) -> Pairs:
    """Matching positions of two word lists, rising on both sides."""
    todo, out = [(0, len(a), 0, len(b))], []
    while todo:
        i, j, k, m = todo.pop()
        while i < j and k < m and a[i] == b[k]:
            out.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            out.append((j, m))
        left, right = Counter(a[i:j]), Counter(b[k:m])
        place = {w: at for at, w in enumerate(b[k:m], k) if right[w] == 1}
        anchors = _rising([(at, place[w]) for at, w in enumerate(a[i:j], i) if left[w] == 1 and w in place])
        out += anchors
        if anchors:
            edges = [(i - 1, k - 1), *anchors, (j, m)]
            todo += [(x + 1, p, y + 1, q) for (x, y), (p, q) in zip(edges, edges[1:], strict=False) if x + 1 < p and y + 1 < q]
    return sorted(out)


def identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Licences named in SPDX lines, each with its first and last word."""
    done = words = 0
    for line in _SPDX.finditer(text):
        for name in _NAME.finditer(text, *line.span(1)):
            if name[1]:
                words += len(_WORD.findall(text[done: name.start()].lower()))
                done = name.start()
                yield name[1].rstrip(".-"), words, words + len(_WORD.findall(name[1])) - 1


def scan_text(text: str, notices: list[tuple[str, list[str]]], coverage: float) -> list[tuple[str, float, int, int]]:
    """(licence, coverage, first word, last word) of each notice in the text, the fullest where they overlap."""
    words = _WORD.findall(text.lower())
    seen = set(words)
    found = [(len(words) + 1, name, 1.0, first, last) for name, first, last in identifiers(text)]
    for name, notice in notices:
        naming = {k for k, w in enumerate(notice) if w in NAMING}
        # A word that the text lacks gets no partner.
        if sum(w in seen for w in notice) < coverage * len(notice):
            continue
        times = Counter(w for w in words if w in set(notice))
        spare = int((1 - coverage) * len(notice)) + 1
        # Of the rarest words, at least one lies in any full enough copy.
        rare = {w for _, w in sorted((times[w], w) for w in notice if times[w])[:spare]}
        done = -1
        for at in (k for k, w in enumerate(words) if w in rare):
            if at <= done:
                continue
            start = max(done + 1, at - 2 * len(notice))
            pairs = align(words[start: at + 2 * len(notice)], notice)
            if pairs and len(pairs) >= coverage * len(notice) and pairs[-1][0] - pairs[0][0] < 2 * len(notice) and naming <= {k for _, k in pairs}:
                first, last = start + pairs[0][0], start + pairs[-1][0]
                found.append((2 * len(pairs) - len(notice), name, len(pairs) / len(notice), first, last))
                done = last
    best: list[tuple] = []
    for hit in sorted(found, key=lambda h: (-h[0], h[3], h[1])):
        if all(hit[4] < x[3] or hit[3] > x[4] for x in best):
            best.append(hit)
    return [hit[1:] for hit in sorted(best, key=lambda h: h[3])]


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, coverage: float = 0.8) -> DataFrame:
    """doc_id, license, coverage, first_word, last_word: one row for each notice in each text.

    Words are counted from 0. NULL and empty texts have no notices. Repeated
    rows repeat their results; where notices overlap, the one with more
    aligned words, less those left over, wins, on a tie the earlier. SPDX
    lines count as notices of the licences they name. Other columns are ignored.
    """
    parts = [(name, _WORD.findall(text.lower())) for name, text in notices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                ids, texts = (rows.column(c).to_pylist() for c in ("doc_id", "text"))
                hits = [(i, *hit) for i, text in zip(ids, texts, strict=True) for hit in scan_text(text or "", parts, coverage)]
                columns = list(zip(*hits, strict=True)) or [()] * 5
                kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    names=["doc_id", "license", "coverage", "first_word", "last_word"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, coverage double, first_word long, last_word long"
    )
