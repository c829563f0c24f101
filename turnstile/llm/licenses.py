"""Licence notices and licence texts in texts, by likeness to known ones.

A passage and a template are compared by the Dice coefficient of their sets of word pairs: twice the
shared pairs over the sum of both sizes. Passages are lines, sentences, paragraphs and all runs of as
many words as the template has, so a notice is found inside a longer line and a licence text across
paragraphs. A coefficient of at least t needs sizes within a factor of (2 - t) / t, and a text that
shares less than the inverse of that factor of a template's pairs has no passage like it, so most texts
are compared with no template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnstile.llm.frames import extended

THRESHOLD = 0.7

# Short notices as authors put them into texts and file heads.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
}

_GNU_HEAD = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version {1} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard file heads and titles. Close relatives are listed too, so that they aren't taken for each other.
HEADS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable "
        "law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."
    ],
    "MIT": ["The MIT License (MIT)"],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    **{name: [_GNU_HEAD.format(*words), f"This work is licensed under the GNU {words[0]}, version {words[1]}."] for name, words in _GNU.items()},
    **{
        f"CC-{short}-4.0": [f"Creative Commons {title} 4.0 International License", f"Creative Commons {title} 4.0 International Public License", f"Licensed under CC {short} 4.0."]
        for short, title in _CREATIVE_COMMONS.items()
    },
}
HEADS["AGPL-3.0"].append("GNU Affero General Public License Version 3, 19 November 2007")

# A run of words inside a longer passage needs so many shared pairs: "the MIT License" alone is no notice.
LEAST_PAIRS = 3

_WORD = re.compile(r"[a-z0-9]+")
_PARAGRAPH = re.compile(r"\n[ \t\r]*\n")
# Lines without a word after a sentence belong to no other.
_SENTENCE = re.compile(r"(?<=[.!?])\s+(?:\W*\n)?|\n[ \t\r]*\n\s*")


def known_templates() -> dict[str, list[str]]:
    """Notices, file heads and the published texts in ``license_texts``, by licence."""
    found = {name: [text] for name, text in NOTICES.items()}
    for name, texts in HEADS.items():
        found.setdefault(name, []).extend(t for t in texts if t not in found[name])
    for file in sorted(files("turnstile.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


def _folded(text: str) -> str:
    """A text of the same length in lower case, with British spelling evened out."""
    return text.replace("\u0130", "I").lower().replace("licence", "license")


def word_pairs(text: str) -> frozenset[tuple[str, str]]:
    """Neighbouring words of a text, in lower case, with British spelling and signs evened out."""
    words = _WORD.findall(_folded(text))
    return frozenset(zip(words, words[1:], strict=False))


class Templates:
    """Known notices and texts, one or several for each licence, ready to be compared."""

    def __init__(self, texts: Mapping[str, str | Sequence[str]], threshold: float):
        self.threshold = threshold
        listed = [(name, text) for name, given in texts.items() for text in ([given] if isinstance(given, str) else given)]
        self.pairs = {(name, number): word_pairs(text) for number, (name, text) in enumerate(listed)}
        self.lengths = {(name, number): len(_WORD.findall(_folded(text))) - 1 for number, (name, text) in enumerate(listed)}
        self.reach = (2 - threshold) / threshold
        self.known = frozenset().union(*self.pairs.values())
        # Rounding must not shut out a template that is just met.
        self.least = {key: len(pairs) / self.reach - 1e-6 for key, pairs in self.pairs.items()}

    def near(self, shared: frozenset | set) -> list[tuple[str, int]]:
        """The templates that a text with these known pairs can have a passage like."""
        return [k for k, least in self.least.items() if 0 < least <= len(shared) and least <= len(shared & self.pairs[k])]

    def best(self, passage: str, among: Sequence[tuple[str, int]] | None = None) -> tuple[str, float] | None:
        """The licence of the most similar template and its coefficient, if it reaches the threshold."""
        pairs = word_pairs(passage)
        n, found = len(pairs), None
        for key in self.pairs if among is None else among:
            other = self.pairs[key]
            m = len(other)
            if not m or not m <= n * self.reach or not n <= m * self.reach:
                continue
            dice = 2 * len(pairs & other) / (n + m)
            if dice >= self.threshold and (found is None or dice > found[1]):
                found = key[0], dice
        return found

    def runs(self, key: tuple[str, int], pairs: list[tuple[str, str]], places: Mapping[tuple[str, str], list[int]]) -> Iterator[tuple[int, int, float]]:
        """Runs of the template's length that reach the threshold: first pair, end and coefficient.

        ``places`` has the places of all known pairs in ``pairs``. A run begins with a shared pair.
        """
        other, length = self.pairs[key], self.lengths[key]
        hits = np.array(sorted(i for p in other & places.keys() for i in places[p]), np.int64)
        inside = np.searchsorted(hits, hits + length) - np.arange(len(hits))
        held: Counter = Counter()
        low = high = shared = 0
        for start in hits[inside >= self.least[key]].tolist():
            if start >= high:
                held.clear()
                low = high = start
                shared = 0
            for pair in pairs[high : start + length]:
                held[pair] += 1
                shared += held[pair] == 1 and pair in other
            high = max(high, min(start + length, len(pairs)))
            for pair in pairs[low:start]:
                held[pair] -= 1
                if not held[pair]:
                    del held[pair]
                    shared -= pair in other
            low = start
            dice = 2 * shared / (len(held) + len(other))
            if dice >= self.threshold and shared >= min(LEAST_PAIRS, len(other)):
                yield start, high, dice


def _parts(text: str, gap: re.Pattern) -> Iterator[tuple[int, str]]:
    """(start, part) of what a pattern parts."""
    start = 0
    for found in gap.finditer(text):
        yield start, text[start : found.start()]
        start = found.end()
    yield start, text[start:]


def passages(text: str) -> Iterator[tuple[int, str]]:
    """(start, passage) of each line, of each paragraph of several lines, and of each sentence."""
    start = 0
    for line in text.split("\n"):
        yield start, line
        start += len(line) + 1
    yield from (p for p in _parts(text, _PARAGRAPH) if "\n" in p[1])
    yield from _parts(text, _SENTENCE)


def _apart(hits: list[dict]) -> list[dict]:
    """The hits in their order. Of those that overlap, only the most similar counts, or else the longest."""
    kept: list[dict] = []
    starts: list[int] = []
    for hit in sorted(hits, key=lambda h: (-h["dice"], h["start"], -h["length"])):
        at, end = bisect_left(starts, hit["start"]), hit["start"] + hit["length"]
        if (not at or kept[at - 1]["start"] + kept[at - 1]["length"] <= hit["start"]) and (at == len(kept) or end <= starts[at]):
            kept.insert(at, hit)
            starts.insert(at, hit["start"])
    return kept


def notices(text: str, templates: Templates) -> list[dict]:
    """The notices of a text in their order. Of passages that overlap, only the most similar counts."""
    folded = _folded(text)
    words = _WORD.findall(folded)
    near = templates.near(templates.known.intersection(zip(words, words[1:], strict=False)))
    if not near:
        return []
    hits = []
    for start, passage in passages(text):
        if best := templates.best(passage, near):
            hits.append({"license": best[0], "start": start, "length": len(passage), "dice": best[1]})
    spans = [m.span() for m in _WORD.finditer(folded)]
    pairs = list(zip(words, words[1:], strict=False))
    places: dict[tuple[str, str], list[int]] = {}
    for i, pair in enumerate(pairs):
        if pair in templates.known:
            places.setdefault(pair, []).append(i)
    for key in near:
        found = [{"license": key[0], "start": spans[a][0], "length": spans[b][1] - spans[a][0], "dice": dice} for a, b, dice in templates.runs(key, pairs, places)]
        hits += _apart(found)
    return _apart(hits)


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``licenses`` of every row: the notices found, with place, length and likeness.

    ``templates`` has one or several wordings of each licence; without it, ``known_templates`` are used.
    Whole texts are read. A text without a notice, an empty or a null one has an empty list. Repeated
    rows and null ids are kept; other columns are not read.
    """
    known = dict(known_templates() if templates is None else templates)
    fields = [("license", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("dice", pa.float64())]

    def run(batches):
        made = Templates(known, threshold)
        for batch in batches:
            out = []
            for text in batch.column(1):
                out.append(notices(text.as_py() or "", made))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(pa.struct(fields)))], [id_col, "licenses"])

    schema = extended(docs.select(id_col), "licenses array<struct<license:string,start:bigint,length:bigint,dice:double>>")
    return docs.select(id_col, text_col).mapInArrow(run, schema)
