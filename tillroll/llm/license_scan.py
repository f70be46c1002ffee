"""Finding licence notices in documents by winnowed fingerprints and banded alignment.

Fingerprints are names of three-word runs. Of every few neighbouring runs of a template the smallest is
kept in an inverted index, which all runs of a document are looked up in for candidates. An alignment
within a narrow band around a candidate's diagonal then says which words match, and where. Words that
tell licences apart, such as Lesser or a version, must be the same in both. SPDX lines are read as they stand.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.names import prefix_sums, run_names, span_names, text_pieces, trimmed, word_spans

RUN = 3
WINDOW = 2
BAND = 6
MIN_COVERAGE = 0.8

_GNU = (
    ("GPL", "General", "1.0 2.0 3.0"),
    ("LGPL", "Library General", "2.0"),
    ("LGPL", "Lesser General", "2.1 3.0"),
    ("AGPL", "Affero General", "3.0"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_NAMED = (
    ("Apache-1.1", "Apache License, Version 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("MIT", "MIT License"),
    ("ISC", "ISC License"),
    ("Zlib", "zlib License"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("EPL-1.0", "Eclipse Public License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("CDDL-1.0", "Common Development and Distribution License, Version 1.0"),
    ("EUPL-1.2", "European Union Public Licence, Version 1.2"),
    ("Artistic-2.0", "Artistic License, Version 2.0"),
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission",
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    for short, kind, versions in _GNU:
        for version in versions.split():
            number = version.removesuffix(".0")
            full = f"GNU {kind} Public License"
            free = (
                "This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{full} as published by the Free Software Foundation, either version {number} of the License"
            )
            for name, later in ((f"{short}-{version}", ""), (f"{short}-{version}-or-later", " or any later version")):
                yield name, f"This work is licensed under the {full}, version {number}{later}"
                yield name, f"licensed under the {full}, version {number}{later}"
                yield name, f"under the terms of the {full}, version {number}{later}"
                yield name, f"{free}{later}"


#: Usual notices by SPDX identifier. LicenseRef-BSD is an opening whose conditions are not given.
NOTICES = (
    *((name, f"Licensed under the {text}") for name, text in _NAMED),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *_gnu_notices(),
    ("LicenseRef-BSD", _BSD[0]),
    ("BSD-2-Clause", f"{_BSD[0]} {_BSD[1]} This software is provided by"),
    ("BSD-3-Clause", f"{_BSD[0]} {_BSD[1]} {_BSD[3]}"),
    ("BSD-4-Clause", f"{_BSD[0]} {_BSD[1]} {_BSD[2]} {_BSD[3]}"),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}") for v in ("1.1", "2.0")),
    *(
        (f"CC-{short}-{version}", text)
        for short, name in _CREATIVE_COMMONS.items()
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
        for text in (f"Licensed under CC {short} {version}", f"licensed under a Creative Commons {name} {version}")
    ),
)
_VERSIONS = "1 1.1 1.2 2 2.1 2.5 3 4"
#: A find must have the same of these words as its template, in the same order.
TELLING = (
    "apache mit isc zlib boost mozilla eclipse common european artistic gnu lesser library affero later bsd 2-clause 3-clause "
    f"provided advertising neither {' '.join(_CREATIVE_COMMONS)} {' '.join(_CREATIVE_COMMONS.values())}"
).lower()

_SPDX = re.compile(rb"SPDX-License-Identifier:")
_ID = rb"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
_EXPRESSION = re.compile(rb"[ \t]*(" + _ID + rb"(?:[ \t]+(?:AND|OR|WITH)[ \t]+" + _ID + rb")*)")

FOUND = "doc_id long, license string, coverage double, matched_words long, start long, end long, notice string"
COLUMNS = [column.split()[0] for column in FOUND.split(", ")]


def _words(data: np.ndarray, offsets: np.ndarray):
    starts, ends, _ = word_spans(data, offsets)
    starts, ends = trimmed(data, starts, ends)
    starts, ends = starts[ends > starts], ends[ends > starts]
    names = span_names(prefix_sums(data, fold_case=True), starts, ends)
    at = np.searchsorted(_WRITTEN, names).clip(0, len(_WRITTEN) - 1)
    return np.where(_WRITTEN[at] == names, _MEANT[at], names), starts, ends, np.searchsorted(starts, offsets)


def _names(words: str) -> np.ndarray:
    parts = [np.frombuffer(word.encode(), np.uint8) for word in words.split()]
    return np.array([span_names(prefix_sums(w, fold_case=True), np.array([0]), np.array([len(w)]))[0] for w in parts])


def _spellings() -> tuple[np.ndarray, np.ndarray]:
    """Names of other ways to write a version, such as v2 or 2.0, sorted, and of the plain number."""
    pairs = [(f"v{v}", v) for v in _VERSIONS.split()]
    pairs += [(f"{mark}{v}.0", v) for v in _VERSIONS.split() if "." not in v for mark in ("", "v")]
    written, meant = (_names(" ".join(words)) for words in zip(*pairs))
    order = np.argsort(written)
    return written[order], meant[order]


_WRITTEN, _MEANT = _spellings()


def spdx_lines(data: bytes, offsets: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """Text number, licence expression, start and end of each SPDX-License-Identifier."""
    for mark in _SPDX.finditer(data):
        text = int(np.searchsorted(offsets, mark.start(), side="right")) - 1
        found = _EXPRESSION.match(data, mark.end(), int(offsets[text + 1])) if mark.end() <= offsets[text + 1] else None
        if found:
            expression = found[1].decode()
            while expression.endswith(")") and expression.count(")") > expression.count("("):
                expression = expression[:-1]
            yield text, expression, mark.start(), found.start(1) + len(expression)


def _winnowed(runs: np.ndarray) -> np.ndarray:
    """Which runs have the smallest name among some WINDOW neighbours."""
    size = min(WINDOW, len(runs))
    if not size:
        return np.zeros(0, bool)
    windows = np.lib.stride_tricks.sliding_window_view(runs, size)
    kept = np.zeros(len(runs), bool)
    kept[np.arange(len(windows)) + windows.argmin(1)] = True
    return kept


def align(template: list[int], words: list[int], shift: int) -> tuple[int, int, int]:
    """Longest common subsequence within BAND of the diagonal where word i + shift matches template word i.

    Returns the number of matched words and the span of text words they lie in.
    """
    best: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i + shift - BAND), min(len(words), i + shift + BAND + 1)):
            options = [best.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0))]
            if words[j] == word:
                count, start, _ = best.get(j - 1, (0, 0, 0))
                options.append((count + 1, start if count else j, j + 1))
            row[j] = max(options, key=lambda found: (found[0], found[1] - found[2]))
        best = row
    return max(best.values(), key=lambda found: (found[0], found[1] - found[2]), default=(0, 0, 0))


def scan_licenses(documents: DataFrame, templates: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """Return FOUND: each notice in a document with its licence, coverage, byte span and text.

    A notice is reported where at least MIN_COVERAGE of a template's words match in order; of
    overlapping finds the one with the most matched words stays. A find with other TELLING words or another
    version than its template is none. Templates need RUN + WINDOW - 1 words.
    Null and empty texts have no notices; repeated rows are reported each time.
    """
    names = []
    for _, text in templates:
        data = np.frombuffer(text.encode(), np.uint8)
        names.append(_words(data, np.array([0, len(data)]))[0])
    index = defaultdict(list)
    for number, words in enumerate(names):
        runs = run_names(words, RUN)
        for at in np.flatnonzero(_winnowed(runs)).tolist():
            index[int(runs[at])].append((number, at))
    known = np.sort(np.array(list(index), np.uint64))
    listed = [words.tolist() for words in names]
    versions, words_apart = set(_names(_VERSIONS).tolist()), set(_names(TELLING).tolist())
    # Numbers in a template without a version, such as those of clauses, tell nothing.
    telling = [words_apart | versions if versions & set(words) else words_apart for words in listed]
    told = [[word for word in words if word in apart] for words, apart in zip(listed, telling)]

    def find(words: np.ndarray, runs: np.ndarray, hits: np.ndarray) -> list[tuple[int, float, int, int, int]]:
        """Best finds in one text's words, none overlapping."""
        tried = {(number, int(hit) - at) for hit in hits for number, at in index[int(runs[hit])]}
        found = []
        for number, shift in tried:
            template = listed[number]
            low = max(0, shift - BAND)
            part = words[low : shift + len(template) + BAND].tolist()
            if not set(told[number]) <= set(part):
                continue
            matched, start, end = align(template, part, shift - low)
            same = [word for word in part[start:end] if word in telling[number]] == told[number]
            if same and matched >= MIN_COVERAGE * len(template):
                found.append((matched, matched / len(template), -number, low + start, low + end))
        chosen: list[tuple] = []
        for item in sorted(found, reverse=True):
            if all(item[4] <= other[3] or item[3] >= other[4] for other in chosen):
                chosen.append(item)
        return chosen

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = []
            for row, data, offsets in text_pieces(batch.column("text")):
                for text, license, start, end in spdx_lines(whole := data.tobytes(), offsets):
                    notice, base = whole[start:end].decode(), int(offsets[text])
                    rows.append((ids[row + text], license, 1.0, len(notice.split()), start - base, end - base, notice))
                words, starts, ends, first = _words(data, offsets)
                runs = run_names(words, RUN)
                if not len(runs) or not len(known):
                    continue
                hits = np.flatnonzero(known[np.searchsorted(known, runs).clip(0, len(known) - 1)] == runs)
                texts = np.searchsorted(first, hits, side="right") - 1
                for text in np.unique(texts).tolist():
                    a, b = int(first[text]), int(first[text + 1])
                    for matched, coverage, number, i, j in find(words[a:b], runs[a:b], hits[texts == text] - a):
                        start, end = int(starts[a + i]), int(ends[a + j - 1])
                        notice = data[start:end].tobytes().decode("utf-8", "replace")
                        base = int(offsets[text])
                        rows.append((ids[row + text], templates[-number][0], coverage, matched, start - base, end - base, notice))
            yield pa.RecordBatch.from_pylist([dict(zip(COLUMNS, r)) for r in rows], SCHEMA)

    types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    SCHEMA = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in FOUND.split(", "))])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, FOUND)
