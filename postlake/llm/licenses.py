"""Licence texts and notices inside documents."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlake.llm.textarrays import mix, text_blocks, word_hashes, word_spans

# Usual notices of common licences: one-line statements and opening clauses.  The
# words in double brackets tell licences apart and must stand together in a text.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the [[Apache License, Version 2.0]].",
    "Apache-2.0 header": (
        'Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'),
    "MIT notice": "Released under the [[MIT License]].",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]].",
}
for _short, _name, _versions in (("GPL", "GNU General Public License", ("1", "2", "3")), ("AGPL", "GNU Affero General Public License", ("3",)),
                                 ("LGPL", "GNU Lesser General Public License", ("2.1", "3")), ("LGPL", "GNU Library General Public License", ("2",))):
    for _v in _versions:
        TEMPLATES[f"{_short}-{_v if '.' in _v else _v + '.0'} notice"] = f"This work is licensed under the [[{_name}, version {_v}]]."
    TEMPLATES.setdefault(f"{_short} header", (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [[{_name}]] "
        "as published by the Free Software Foundation"))
for _short, _name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v, _area in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        _old = _name if _v == "4.0" else _name.replace("NoDerivatives", "NoDerivs")
        TEMPLATES[f"CC-{_short}-{_v} notice"] = (
            f"Licensed under [[CC {_short} {_v}]].",
            f"This work is licensed under a [[Creative Commons {_old} {_v}]] {_area} License.")
# What follows these words up to the end of the licence expression is the licence's name.
DECLARED = "SPDX identifier"
TEMPLATES[DECLARED] = "[[SPDX-License-Identifier]]"
EXPRESSION = re.compile(rb"[ \t]*:[ \t]*(\(*[\w+-]+(?:[.:][\w+-]+)*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w+-]+(?:[.:][\w+-]+)*\)*)*)")
# Titles that tell the texts in ``license_texts`` from later and earlier versions.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "Artistic-1.0-Perl": "The Artistic License",
    "BSL-1.0": "Boost Software License Version 1.0",
    "CC0-1.0": "CC0 1.0 Universal",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
GAP = np.ones(256, bool)
GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def full_texts(folder: str | Path = Path(__file__).parent / "license_texts", titles: dict[str, str] = TITLES) -> dict[str, str]:
    """A template ``<name> text`` for every file ``<name>.txt`` of a folder.

    The words that ``titles`` gives for a name must stand together in a
    document; a licence without a title there is known by its text alone.
    """
    found = {}
    for file in sorted(Path(folder).glob("*.txt")):
        text = file.read_text("utf-8")
        if file.stem in titles:
            title = r"\W+".join(map(re.escape, titles[file.stem].split()))
            text, marked = re.subn(title, r"[[\g<0>]]", text, count=1, flags=re.IGNORECASE)
            if not marked:
                raise ValueError(f"{file} has no title {titles[file.stem]!r}")
        found[f"{file.stem} text"] = text
    return found


def hashed_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and hash of every run of letters and digits, and each text's first."""
    start, end, first = word_spans(data, at, GAP[data])
    return start, end, word_hashes(data, start, end, lower=True), first


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` words in a row."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + words[k:k + len(out)] + np.uint64(k + 1))
    return out


def winnow(hashes: np.ndarray, window: int) -> list[int]:
    """Positions of the smallest hash of every window, the last of equals.  A
    shared passage of ``window`` hashes shares one of them."""
    if len(hashes) <= window:
        return [int(len(hashes) - 1 - np.argmin(hashes[::-1]))] if len(hashes) else []
    return sorted({i + window - 1 - int(np.argmin(hashes[i:i + window][::-1])) for i in range(len(hashes) - window + 1)})


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Best local alignment of two word sequences near one diagonal.

    Word ``i`` of the template is compared with the words ``i + shift - band`` to ``i + shift +
    band`` of the text.  A match scores 1 and a gap or substitution -1.
    Returns matched template words and the first and last matched text word, exclusive.
    """
    if shift >= 0 and np.array_equal(template, text[shift:shift + len(template)]):
        return len(template), shift, shift + len(template)
    best, width = (0, 0, 0, 0), 2 * band + 1
    # Per cell: score, matched words, first text word.
    above = [(0, 0, -1)] * (width + 1)
    for i, word in enumerate(template):
        row = [(0, 0, -1)] * (width + 1)
        for b in range(width):
            j = i + shift - band + b
            if not 0 <= j < len(text):
                continue
            score, matched, begin = above[b]
            if text[j] == word:
                cell = (score + 1, matched + 1, begin if score else j)
            else:
                cell = (score - 1, matched, begin)
            for other in (above[b + 1], row[b - 1] if b else (0, 0, -1)):
                if other[0] - 1 > cell[0]:
                    cell = (other[0] - 1, *other[1:])
            row[b] = cell if cell[0] > 0 else (0, 0, -1)
            if text[j] == word and (cell[0], cell[1]) > best[:2]:
                best = (cell[0], cell[1], cell[2], j + 1)
        above = row
    return best[1:]


def best_apart(rows: list[tuple]) -> list[tuple]:
    """Of ``(score, text, name, coverage, start, end)`` rows, the best where spans of a text overlap."""
    kept, spans = [], defaultdict(list)
    for row in sorted(rows, key=lambda r: (-r[0], -r[3], r[1:])):
        _, text, _, _, a, b = row
        at = bisect_left(spans[text], (a, b))
        if (at and spans[text][at - 1][1] > a) or (at < len(spans[text]) and spans[text][at][0] < b):
            continue
        spans[text].insert(at, (a, b))
        kept.append(row[1:])
    return sorted(kept)


def copies(parts: Iterable[tuple[int, int, int, int, int]], apart: int) -> Iterator[tuple[int, int, int]]:
    """Put the sections of a template together that belong to one copy of it.

    ``parts`` holds, per section found, where in the text the template would begin, the section,
    its matched words and its first and last text word, exclusive.  Sections of one copy
    agree about the beginning, up to the words inserted or left out between two of them.
    Yields matched words, first and last text word, exclusive, of each copy.
    """
    copy, last = {}, None
    for part in [*sorted(parts), None]:
        if copy and (part is None or part[0] > last + apart):
            yield sum(p[2] for p in copy.values()), min(p[3] for p in copy.values()), max(p[4] for p in copy.values())
            copy = {}
        if part is not None:
            last = part[0]
            if part[1] not in copy or part[2] > copy[part[1]][2]:
                copy[part[1]] = part


def scan_licenses(docs: DataFrame, templates: dict[str, str | tuple[str, ...]] | None = None, least_coverage: float = 0.8,
                  gram: int = 3, window: int = 2, band: int = 8, section: int = 100) -> DataFrame:
    """Find where documents carry a licence: its full text, a notice or an SPDX identifier.

    An inverted index holds each template's winnowed fingerprints.  Every
    run of ``gram`` words of every text is looked up in it; hits near one
    diagonal are one candidate, which a banded alignment settles.  Templates
    longer than ``section`` words are aligned section by section, so words
    inserted into a long text don't move the rest out of the band.

    Takes ``doc_id`` and ``text``; other columns are ignored.  ``templates`` are by default
    ``TEMPLATES`` and ``full_texts()``; add your own to these.  Returns
    ``doc_id, license, coverage, start, end``: a row for every place where
    at least ``least_coverage`` of a template's words match, with the span in
    code points; where spans overlap, the best template's.  A template may have
    several wordings, and its words in ``[[double brackets]]`` must stand in
    the text with nothing between them.  Letter case, punctuation and line breaks don't matter.
    An SPDX identifier is reported as ``<expression> identifier``.
    Documents without a licence, null and empty texts give no row.
    """
    templates = TEMPLATES | full_texts() if templates is None else templates
    wordings = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    names, words, marked, sections, index = [name for name, _ in wordings], [], [], [], []

    def word_list(text: str) -> np.ndarray:
        data = np.frombuffer(text.encode(), np.uint8)
        return hashed_words(data, np.array([0, len(data)]))[2]

    for k, (_, text) in enumerate(wordings):
        words.append(word_list(text))
        marked.append([word_list(m) for m in re.findall(r"\[\[(.+?)\]\]", text, re.DOTALL)])
        if len(words[k]) < gram:
            raise ValueError(f"template {names[k]!r} has fewer than {gram} words")
        hashes = grams(words[k], gram)
        chosen = winnow(hashes, window)
        cuts = np.linspace(0, len(words[k]), 1 - -len(words[k]) // section).astype(int).tolist()
        for a, b in zip(cuts, cuts[1:]):
            own = [i for i in chosen if a <= i < b]
            # Every differing word spoils up to ``gram`` fingerprints; half of the rest may go to inserted words.
            least_hits = max(1, (len(own) - gram * int((1 - least_coverage) * (b - a))) // 2)
            index += [(int(hashes[i]), len(sections), i) for i in own]
            sections.append((k, a, b, min(band, (b - a - 1) // 2), least_hits))
    index.sort()
    prints = np.array([h for h, _, _ in index], np.uint64)
    print_section, print_word = np.array([i[1:] for i in index]).T
    least = np.array([s[4] for s in sections])

    def candidates(hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], dict[int, list[int]]]:
        """Per text and template: the sections hit, and where in the text the template would begin."""
        found = grams(hashes, gram)
        place = np.searchsorted(prints, found)
        at = np.flatnonzero(prints[np.minimum(place, len(prints) - 1)] == found)
        times = np.searchsorted(prints, found[at], "right") - place[at]
        entry = np.arange(times.sum()) + np.repeat(place[at] - np.cumsum(times) + times, times)
        at = np.repeat(at, times)
        text = np.searchsorted(first, at, "right") - 1
        begin, part = at - first[text] - print_word[entry], print_section[entry]
        order = np.lexsort((begin, part, text))
        text, part, begin = text[order], part[order], begin[order]
        group = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
        key = group * (np.ptp(begin) + band + 1 if len(begin) else 1) + begin
        hits = np.searchsorted(key, key + band, "right") - np.arange(len(key))
        out = defaultdict(lambda: defaultdict(list))
        for h in np.flatnonzero(hits >= least[part]).tolist():
            s, b = int(part[h]), int(begin[h])
            begins = out[int(text[h]), sections[s][0]][s]
            if not begins or b > begins[-1] + sections[s][3]:
                begins.append(b)
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for first_text, _, data, at in text_blocks(batch.column(1)):
                start, end, hashes, first = hashed_words(data, at)
                matches = []
                for (text, k), hit in candidates(hashes, first).items():
                    least_words = least_coverage * len(words[k])
                    if sum(sections[s][2] - sections[s][1] for s in hit) < least_words:
                        continue
                    own, parts = hashes[first[text]:first[text + 1]], []
                    for s, begins in hit.items():
                        _, a, b, reach, _ = sections[s]
                        for begin in begins:
                            lo = max(0, begin + a - reach)
                            matched, x, y = align(words[k][a:b], own[lo:max(lo, begin + b + reach)], begin + a - lo, reach)
                            if 2 * matched >= b - a:
                                parts.append((begin, s, matched, lo + x, lo + y))
                    for matched, x, y in copies(parts, min(section, len(words[k]) // 2)):
                        if matched >= least_words and all((grams(own[x:y], len(m)) == grams(m, len(m))).any() for m in marked[k]):
                            matches.append((text, k, matched, int(start[first[text] + x]), int(end[first[text] + y - 1])))
                if matches:
                    points = np.cumsum((data & 0xC0) != 0x80)
                for text, k, matched, a, b in matches:
                    name = names[k]
                    if name == DECLARED:
                        expression = EXPRESSION.match(data, b, int(at[text + 1]))
                        if not expression:
                            continue
                        name, b = expression[1].decode(), expression.end()
                        extra = max(0, name.count(")") - name.count("("))  # closes a bracket around the whole remark
                        name, b = name[:len(name) - extra] + " identifier", b - extra
                    before = points[at[text]] - 1
                    rows.append((2 * matched - len(words[k]), first_text + text, name, matched / len(words[k]),
                                 int(points[a] - before) - 1, int(points[b - 1] - before)))
            if rows:
                text, name, coverage, a, b = zip(*best_apart(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), pa.array(name), pa.array(coverage), pa.array(a, pa.int64()), pa.array(b, pa.int64())],
                    names=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan, "doc_id bigint, license string, coverage double, start bigint, end bigint")
