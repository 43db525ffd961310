"""Finding licence texts in documents with a generalised suffix automaton of licence wordings."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.storage import map_batches
from tunelens.llm.words import ALPHANUMERIC, Words, hash_phrase, hash_words, sliced

#: Short phrases that name a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Wordings of public licences and of the notices that apply them.
TEMPLATES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
        "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
        "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and "
        "this permission notice shall be included in all copies or substantial portions of the Software."
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ),
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
#: What stands before a licence's name in a one-sentence notice, such as "Released under the MIT License".
OPENINGS = (
    "under", "under the", "under a", "under an", "under terms of the", "under the terms of", "under the terms of the", "or", "or the",
    "SPDX-License-Identifier:", "License:",
)
#: Names that mean something else too count only after these.
UNCLEAR = ("MIT", "ISC")
CLEAR_OPENINGS = (
    "licensed under", "released under", "distributed under", "available under", "provided under", "published under", "licensed under the",
    "released under the", "distributed under the", "available under the", "provided under the", "published under the",
    "SPDX-License-Identifier:", "License:",
)
#: Names that tell the licence wherever they stand, such as in a heading.
ALONE = {
    "agpl": ("AGPL-3.0-only", "AGPL-3.0-or-later"), "apache-2.0": ("Apache License 2.0", "Apache License, Version 2.0"),
    "bsd": ("BSD License", "BSD-2-Clause", "BSD-3-Clause"), "gpl": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    "isc": ("ISC License",), "lgpl": ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"), "mit": ("MIT License",),
    "mpl-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
}
#: Names of licences in such notices.
NAMES = {
    "agpl": ("GNU Affero General Public License", "Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3"),
    "apache-1.1": ("Apache License, Version 1.1", "Apache License 1.1", "Apache Software License, Version 1.1", "Apache-1.1"),
    "apache-2.0": ("Apache License", "Apache Software License", "Apache 2.0", "Apache 2", "Apache v2", "Apache Public License", "ASL 2.0"),
    "bsd": (
        "BSD License", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "two-clause BSD", "three-clause BSD",
        "BSD-style license", "new BSD license", "modified BSD license", "revised BSD license", "simplified BSD license",
    ),
    "cc-by": ("CC BY", "Creative Commons Attribution"),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-Non-Commercial"),
    "cc-by-nc-nd": ("CC BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives", "Creative Commons Attribution-NonCommercial-NoDerivs"),
    "cc-by-nc-sa": ("CC BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-Share Alike"),
    "cc0": ("CC0", "CC-0", "Creative Commons Zero", "Creative Commons CC0"),
    "gpl": ("GNU General Public License", "General Public License", "GNU GPL", "GNU Public License", "GPL", "GPLv2", "GPLv3"),
    "isc": ("ISC License", "ISC"),
    "lgpl": ("GNU Lesser General Public License", "Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv2", "LGPLv3"),
    "mit": ("MIT License", "MIT", "Expat License", "MIT/Expat License", "MIT-style license", "MIT Open Source License"),
    "mpl-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "mpl-2.0": ("Mozilla Public License", "MPL", "MPLv2"),
    "unlicense": ("Unlicense",),
}


def one_sentence_notices() -> dict[str, str]:
    """Every opening with every name, and names that stand alone, in both spellings of "license", with the licence's label."""
    notices = {x: label for label, names in ALONE.items() for x in names}
    for label, names in NAMES.items():
        for name in names:
            notices |= {f"{opening} {name}": label for opening in (CLEAR_OPENINGS if name in UNCLEAR else OPENINGS)}
    return notices | {x.replace("icense", "icence"): label for x, label in notices.items()}


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    texts: dict[int, list[int]] = field(default_factory=dict)
    phrases: set[int] = field(default_factory=set)


class SuffixAutomaton:
    """All factors of several word sequences; each state knows in which texts its factors end, and where."""

    def __init__(self, texts: list[list[int]]) -> None:
        self.states = [_State()]
        for number, text in enumerate(texts):
            last = 0
            for word in text:
                last = self._extend(last, word)
        for number, text in enumerate(texts):
            for place, (state, _) in enumerate(self.statistics(text)):
                for suffix in self.suffixes(state):
                    self.states[suffix].texts.setdefault(number, []).append(place + 1)

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        known = states[last].next.get(word)
        if known is not None:
            return known if states[known].length == states[last].length + 1 else self._split(last, word, known)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            found = states[last].next[word]
            states[new].link = found if states[found].length == states[last].length + 1 else self._split(last, word, found)
        return new

    def _split(self, from_: int, word: int, found: int) -> int:
        """Give the factors of ``found`` that are reached from ``from_`` a state of their own."""
        states, old = self.states, self.states[found]
        own = len(states)
        states.append(_State(states[from_].length + 1, old.link, dict(old.next)))
        old.link = own
        while from_ >= 0 and states[from_].next.get(word) == found:
            states[from_].next[word] = own
            from_ = states[from_].link
        return own

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the longest factor that ends there: its state and its length."""
        at, length = 0, 0
        for word in words:
            while at and word not in self.states[at].next:
                at = self.states[at].link
                length = self.states[at].length
            if word in self.states[at].next:
                at, length = self.states[at].next[word], length + 1
            yield at, length

    def suffixes(self, state: int) -> Iterator[int]:
        while state > 0:
            yield state
            state = self.states[state].link


@dataclass(frozen=True)
class Span:
    """Words ``start`` to ``end`` (exclusive) that follow a licence's wording, ``share`` of which they cover."""

    label: str
    start: int
    end: int
    share: float


class LicenseScanner:
    """Finds phrases and short notices exactly, and wordings in spans of long shared passages.

    A wording's span joins passages of ``passage`` words or more that are at
    most ``gap`` words apart. Each has its place in the wording, after that of
    the passage before if it occurs there. The span counts once ``share`` of
    the wording's words are covered; a word that is repeated counts once.
    A notice counts only as a whole, since its last words tell the licence.
    """

    def __init__(
        self, phrases: dict[str, str], templates: dict[str, str], notices: dict[str, str] | None = None,
        passage: int = 5, gap: int = 12, share: float = 0.5,
    ) -> None:
        notices = notices or {}
        self.passage, self.gap, self.share = passage, gap, share
        self.labels = [*phrases.values(), *notices.values(), *templates]
        texts = [hash_phrase(x, ALPHANUMERIC) for x in [*phrases, *notices, *templates.values()]]
        self.sizes = [len(x) for x in texts]
        self.vocabulary = np.unique(np.concatenate(texts))
        coded = [np.searchsorted(self.vocabulary, x).tolist() for x in texts]
        self.automaton = SuffixAutomaton(coded)
        self.pairs = np.unique([a * len(self.vocabulary) + b for x in coded for a, b in zip(x, x[1:], strict=False)])
        self.n_phrases, self.n_exact = len(phrases), len(phrases) + len(notices)
        for number, words in enumerate(coded[:self.n_exact]):
            for state, _ in self.automaton.statistics(words):
                pass
            self.automaton.states[state].phrases.add(number)

    def passages(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Document, place and codes of every run of words whose neighbours also stand side by side in a wording."""
        code = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[code] == words.hashes
        pair = np.zeros(len(code) + 1, dtype=bool)
        pair[1:-1] = known[1:] & known[:-1] & np.isin(code[:-1] * len(self.vocabulary) + code[1:], self.pairs)
        pair[words.first] = False
        starts = np.flatnonzero(pair[1:] & ~pair[:-1])
        ends = np.flatnonzero(pair[:-1] & ~pair[1:]) + 1
        rows = np.searchsorted(words.first, starts, side="right") - 1
        for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True):
            yield row, start - int(words.first[row]), code[start:end].tolist()

    def scan(self, words: Words) -> tuple[dict[int, list[tuple[int, str]]], dict[int, list[Span]]]:
        """Places of phrases (first word, label) and spans of notices and wordings, by document."""
        phrases, notices, matches = defaultdict(list), defaultdict(list), defaultdict(lambda: defaultdict(list))
        states = self.automaton.states
        for row, start, codes in self.passages(words):
            found = list(self.automaton.statistics(codes))
            for place, (state, length) in enumerate(found):
                for suffix in self.automaton.suffixes(state):
                    for x in states[suffix].phrases:
                        begin = start + place + 1 - self.sizes[x]
                        if self.sizes[x] <= length and x < self.n_phrases:
                            phrases[row].append((begin, self.labels[x]))
                        elif self.sizes[x] <= length:
                            notices[row].append(Span(self.labels[x], begin, start + place + 1, 1.0))
                if length >= self.passage and (place + 1 == len(found) or found[place + 1][1] <= length):
                    end = start + place + 1
                    for text, places in states[state].texts.items():
                        if text >= self.n_exact:
                            matches[row][text].append((end - length, end, places))
        spans = {row: list(self._spans(by_text)) for row, by_text in matches.items()}
        for row, found in notices.items():
            spans[row] = [*self._apart(found, spans.get(row, [])), *spans.get(row, [])]
        return phrases, spans

    @staticmethod
    def _apart(notices: list[Span], wordings: list[Span]) -> Iterator[Span]:
        """Notices that are not part of a longer one, nor of the same licence's wording; overlapping ones of a licence are joined."""
        covered: dict[str, list[Span]] = defaultdict(list)
        for x in wordings:
            covered[x.label].append(x)
        joined: list[Span] = []
        for own in sorted(set(notices), key=lambda x: (x.start, -x.end)):
            if joined and own.start < joined[-1].end and own.label == joined[-1].label:
                joined[-1] = Span(own.label, joined[-1].start, max(own.end, joined[-1].end), 1.0)
            elif not joined or own.end > joined[-1].end:
                joined.append(own)
        for own in joined:
            if not any(x.start <= own.start and own.end <= x.end for x in covered[own.label]):
                yield own

    def _spans(self, by_text: dict[int, list[tuple[int, int, list[int]]]]) -> Iterator[Span]:
        for text, found in by_text.items():
            begin, end, reached, covered = found[0][0], found[0][0], 0, np.zeros(self.sizes[text], dtype=bool)
            for start, stop, places in [*found, (float("inf"), 0, [])]:
                if start > end + self.gap:
                    if covered.mean() >= self.share:
                        yield Span(self.labels[text], begin, end, float(covered.mean()))
                    begin, end, reached = start, start, 0
                    covered[:] = False
                if places:
                    reached = next((x for x in places if x > reached), places[0])
                    covered[reached - (stop - start):reached] = True
                end = max(end, stop)


@cache
def _scanner() -> LicenseScanner:
    return LicenseScanner(PHRASES, TEMPLATES, one_sentence_notices())


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licence phrases, one-sentence notices and wordings in it.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (the first words of the first and last of
    them, from 0, else null), ``base_labels``, ``labels`` (of phrases, notices
    and wordings; distinct, sorted, joined by commas), ``score`` (the largest
    share of a wording that is present; 1 for a phrase or notice) and ``spans``
    of notices and wordings.
    Words are runs of letters, digits and non-ASCII characters, compared
    without the case of A-Z. Null and empty texts have no words; repeated rows
    are scanned each. Other columns are ignored.
    """
    columns = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<label:string,start:long,end:long,share:double>>"
    )
    kinds = [pa.int64()] * 5 + [pa.string()] * 2 + [
        pa.float64(), pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])),
    ]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner()
        for batch in sliced(batches):
            words = hash_words(batch.column(1), ALPHANUMERIC)
            phrases, spans = scanner.scan(words)
            rows = []
            for row, (doc_id, count) in enumerate(zip(batch.column(0).to_pylist(), words.counts.tolist(), strict=True)):
                places, own = phrases.get(row, ()), spans.get(row, ())
                starts, base = [x[0] for x in places], {x[1] for x in places}
                rows.append((
                    doc_id, count, len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {x.label for x in own})), 1.0 if places else max((x.share for x in own), default=0.0),
                    [vars(x) for x in own],
                ))
            if rows:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds, strict=True)], [x.split()[0] for x in columns.split(", ")])

    return map_batches(docs.select(F.col(key), F.col(text)), scan, columns)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
