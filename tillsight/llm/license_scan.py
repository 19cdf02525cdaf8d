"""License notices in texts, with the part of the notice that is there.

Notices and texts are cut to runs of three words, of which winnowing picks a few
by their hash, the same ones wherever the same words stand.  An inverted index
from these to the notices names the candidates and where they would lie.  There,
notice and text are aligned word by word within a band, which tolerates changed,
missing and added words, but for those that tell a notice from a similar one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.hashing import Runs, WordHashes, digest

# Notices as projects state them, in short or in full.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT full text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software."),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version."),
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."),
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0 in full": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY short": "Licensed under CC BY 4.0.",
    "CC-BY-SA short": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "This work is dedicated to the public domain under the CC0 1.0 Universal license.",
}
RUN, WINNOW, BAND = 3, 3, 8
MIN_COVERAGE = 0.8
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MARKS = b".,;:!?()[]{}\"'`*#<>|$%&"
TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MATCHES = "doc bigint, license string, coverage double, start int, end int, matched string"


class PlainHashes(WordHashes):
    """Hashes of words without the marks around them."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        if word.strip(MARKS) != word:
            value = self[word] = digest(word.strip(MARKS))
        return value


def word_hashes(text: str | None, hashes: PlainHashes) -> np.ndarray:
    return hashes.of((text or "").encode().translate(TO_LOWER).split())


def fingerprints(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the runs that winnowing picks: of every ``WINNOW``
    neighbouring runs, the one with the smallest hash."""
    runs = Runs(words).windows(min(RUN, max(len(words), 1)))
    if len(runs) <= WINNOW:
        at = np.array([runs.argmin()] if len(runs) else [], np.int64)
    else:
        at = np.unique(np.lib.stride_tricks.sliding_window_view(runs, WINNOW).argmin(axis=1)
                       + np.arange(len(runs) - WINNOW + 1))
    return runs[at], at


def align(notice: list[int], words: list[int], offset: int) -> tuple[int, int, int]:
    """Longest common subsequence of the notice and the words, where word
    ``offset`` faces the notice's first and no word strays more than ``BAND``
    places: number of common words, first and last of them in ``words``."""
    nothing = (0, 0, 0)
    row = {}
    for i, word in enumerate(notice):
        new = {}
        for j in range(max(0, offset + i - BAND), min(len(words), offset + i + BAND + 1)):
            best = max(row.get(j, nothing), new.get(j - 1, nothing))
            if words[j] == word:
                n, first, _ = row.get(j - 1, nothing)
                best = max(best, (n + 1, first if n else -j, -j))
            new[j] = best
        row = new
    n, first, last = max(row.values(), default=nothing)
    return n, -first, -last


def telling_words(notices: dict[str, list[int]], alike: float = 0.5) -> dict[str, set[int]]:
    """For each notice the words that a similar notice does not have, such as
    version numbers."""
    telling: dict[str, set[int]] = defaultdict(set)
    for name, words in notices.items():
        for other in notices.values():
            if other is not words and len(set(words) & set(other)) >= alike * max(len(set(words)), len(set(other))):
                telling[name] |= set(words) - set(other)
    return telling


def scan(text: str, hashes: PlainHashes, notices: dict[str, list[int]], index: dict[int, list[tuple[str, int]]],
         keys: np.ndarray, telling: dict[str, set[int]], min_coverage: float) -> list[tuple[str, float, int, int]]:
    """Notices in a text: name, coverage, first and last word, one for each
    place, where several cover it the one with the most common words."""
    words = word_hashes(text, hashes)
    runs, at = fingerprints(words)
    hits = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, runs), len(keys) - 1)] == runs)
    places: dict[str, set[int]] = defaultdict(set)
    for run, place in zip(runs[hits].tolist(), at[hits].tolist()):
        for name, start in index[run]:
            places[name].add(place - start)
    found = []
    for name, offsets in places.items():
        notice, done = notices[name], None
        for offset in sorted(offsets):
            if done is not None and offset <= done + BAND // 2:
                continue
            done, low = offset, max(0, offset - BAND)
            near = words[low:max(0, offset + len(notice) + BAND)].tolist()
            n, first, last = align(notice, near, offset - low)
            if n >= min_coverage * len(notice) and telling[name] <= set(near[first:last + 1]):
                found.append((n, name, n / len(notice), low + first, low + last))
    kept: list[tuple] = []
    taken = np.zeros(len(words) + 1, bool)
    for n, name, coverage, first, last in sorted(found, key=lambda f: (-f[0], -f[2], f[1], f[3])):
        if not taken[first:last + 1].any():
            taken[first:last + 1] = True
            kept.append((name, coverage, first, last))
    return sorted(kept, key=lambda k: k[2])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  notices: dict[str, str] = NOTICES, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per notice found: id, ``license``, ``coverage`` (share of the
    notice's words that are there, in order), ``start`` and ``end`` in code
    points (end exclusive) and the ``matched`` text.

    Case and marks around words don't matter.  A null or empty text has no
    notice, and such documents no row; repeated rows are scanned each on its
    own.  An empty table gives an empty result."""
    hashes = PlainHashes()
    known = {name: word_hashes(text, hashes) for name, text in notices.items()}
    index: dict[int, list[tuple[str, int]]] = defaultdict(list)
    for name, words in known.items():
        for run, at in zip(*(x.tolist() for x in fingerprints(words))):
            index[run].append((name, at))
    keys = np.array(sorted(index), np.uint64)
    listed = {name: words.tolist() for name, words in known.items()}
    telling = telling_words(listed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PlainHashes()
        for batch in batches:
            rows = []
            for doc, value in zip(batch.column("doc"), batch.column("text")):
                text = value.as_py() or ""
                found = scan(text, own, listed, index, keys, telling, min_coverage)
                spans = [m.span() for m in WORD.finditer(text)] if found else []
                rows += [(doc.as_py(), name, coverage, spans[a][0], spans[b][1], text[spans[a][0]:spans[b][1]])
                         for name, coverage, a, b in found]
            types = [pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32(), pa.string()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             [c.split()[0] for c in MATCHES.split(", ")])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, MATCHES).withColumnRenamed("doc", id_col)
