"""Licence notices in documents, by likeness to known notices.

Templates are short notices, licence paragraphs and full licence texts. Lines, paragraphs
and, so that notices inside a sentence or across lines count too, every stretch of words
as long as a template are compared with the templates in lower case and without ASCII
punctuation, by the Dice coefficient over neighbouring pairs of words. A coefficient
bounds how much longer or shorter a passage can be than its template, and how many of
the template's pairs the document must hold at all, so few comparisons are made.

Null and empty texts hold no notices. Repeated rows are reported each.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stintwise.llm.frames import per_batch
from stintwise.llm.texthash import BASE, NOT_LETTERS, HashTable, chunks, mix, word_hashes

# Notices as they stand in files and on pages, by SPDX name.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License. You may obtain a copy of "
                   "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found "
                     "in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International "
                  "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
                "2.0."),
    *((f"{short}-{version}.{minor}",
       f"This program is free software: you can redistribute it and/or modify it under the terms "
       f"of the GNU {name}General Public License as published by the Free Software Foundation, "
       f"either version {version}{'.1' if minor else ''} of the License, or (at your option) any "
       f"later version.")
      for short, name, version, minor in [
          ("AGPL", "Affero ", 3, 0), ("GPL", "", 2, 0), ("GPL", "", 3, 0),
          ("LGPL", "Lesser ", 2, 1), ("LGPL", "Lesser ", 3, 0)]),
]
# Licences short enough to be quoted by the paragraph.
BY_PARAGRAPH = {"MIT"}
PERCENT = 80
# Templates of fewer pairs are titles, which count on a line of their own only.
LEAST_INSIDE = 4

_GAP = re.compile(r"[\x00-\x20!-/:-@\[-`{-\x7f]+")
_PARAGRAPH = re.compile(r"\n[ \t\r]*\n")


def known_templates() -> list[tuple[str, str]]:
    """``TEMPLATES`` with the full texts of licences, by SPDX name."""
    out = list(TEMPLATES)
    for file in sorted(resources.files("stintwise.llm").joinpath("license_texts").iterdir(),
                       key=lambda file: file.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        out.append((name, text))
        if name in BY_PARAGRAPH:
            out += [(name, part) for part in _PARAGRAPH.split(text) if part.strip()]
    return out


def _words(text: str) -> list[str]:
    return [w for w in _GAP.split(text.lower()) if w]


def _pairs(words: list[str]) -> list[tuple[str, str]]:
    return list(zip(words[:-1], words[1:]))


def _windows(pairs: list[tuple[str, str]], template: Counter, size: int
             ) -> list[tuple[float, int, int]]:
    """(coefficient, start, end) of the stretches of ``size`` pairs that reach the threshold.

    Of stretches that start one after another, only the best is given.
    """
    size_here = min(size, len(pairs))
    left, common, out, last = template.copy(), 0, [], -2
    for end, pair in enumerate(pairs, 1):
        if pair in template:
            common += left[pair] > 0
            left[pair] -= 1
        start = end - size_here
        if start > 0 and (gone := pairs[start - 1]) in template:
            left[gone] += 1
            common -= left[gone] > 0
        if start >= 0 and 200 * common >= PERCENT * (size + size_here):
            found = 2 * common / (size + size_here), start, end
            if last == start - 1:
                out[-1] = max(out[-1], found, key=lambda x: x[0])
            else:
                out.append(found)
            last = start
    return out


class Templates:
    """Word pairs of the templates, counted and as a table of hashes."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.pairs = [Counter(_pairs(_words(text))) for _, text in templates]
        self.sizes = [sum(p.values()) for p in self.pairs]
        hashes, owner = [], []
        for i, (_, text) in enumerate(templates):
            for chunk in chunks(pa.array([text])):
                words, _ = word_hashes(chunk, NOT_LETTERS)
                found = np.unique(mix(words[:-1] * BASE + words[1:]))
                hashes.append(found)
                owner.append(np.full(len(found), i))
        self.owner, self.table = np.concatenate(owner), HashTable(np.concatenate(hashes))
        self.distinct = np.bincount(self.owner)

    def candidates(self, texts: pa.Array) -> dict[int, set[int]]:
        """Rows that hold enough distinct pairs of a template, with those templates."""
        out: dict[int, set[int]] = {}
        for chunk in chunks(texts):
            words, first = word_hashes(chunk, NOT_LETTERS)
            at, place = self.table.find(mix(words[:-1] * BASE + words[1:]))
            doc = np.searchsorted(first, at, side="right") - 1
            doc, place = np.divmod(np.unique(doc * len(self.owner) + place), len(self.owner))
            both, n = np.unique(doc * len(self.names) + self.owner[place], return_counts=True)
            both = np.stack(np.divmod(both, len(self.names)), axis=1)
            # A coefficient c needs c / (2 - c) of the template's pairs; repeats may hide some.
            enough = n * (200 - PERCENT) >= PERCENT * self.distinct[both[:, 1]] - (200 - PERCENT)
            for row, template in both[enough].tolist():
                out.setdefault(row + chunk.first, set()).add(template)
        return out

    def best(self, text: str, templates: set[int]) -> dict[str, float]:
        """The highest coefficient of each licence in the text, if it reaches the threshold.

        A passage counts for the licence that it is most like.
        """
        pairs = _pairs(_words(text))
        found = [(dice, self.sizes[i], start, end, self.names[i]) for i in templates
                 if self.sizes[i] >= LEAST_INSIDE
                 for dice, start, end in _windows(pairs, self.pairs[i], self.sizes[i])]
        for parts in (text.split("\n"), _PARAGRAPH.split(text)):
            at = 0
            for part in parts:
                words = _words(part)
                size = max(0, len(words) - 1)
                fits = [i for i in templates if size and 200 * min(size, self.sizes[i])
                        >= PERCENT * (size + self.sizes[i])]
                held = Counter(_pairs(words)) if fits else Counter()
                for i in fits:
                    dice = 2 * (held & self.pairs[i]).total() / (size + self.sizes[i])
                    if 100 * dice >= PERCENT:
                        found.append((dice, self.sizes[i], at, at + size, self.names[i]))
                at += len(words)
        taken: list[tuple[int, int, str]] = []
        out: dict[str, float] = {}
        for dice, _, start, end, name in sorted(found, reverse=True):
            if all(name == other or end <= low or high <= start for low, high, other in taken):
                taken.append((start, end, name))
                out.setdefault(name, dice)
        return out


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """(doc_id, license, dice) of the notices that each document holds."""
    templates = known_templates() if templates is None else templates
    held: list[Templates] = []

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        if not held:
            held.append(Templates(templates))
        texts = batch.column("text")
        rows = [(row, name, dice) for row, some in held[0].candidates(texts).items()
                for name, dice in held[0].best(texts[row].as_py(), some).items()]
        if not rows:
            return None
        row, name, dice = zip(*rows)
        return pa.record_batch([batch.column("doc_id").take(pa.array(row)), pa.array(name),
                                pa.array(dice)], ["doc_id", "license", "dice"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_batch(docs.select("doc_id", "text"), scan,
                     f"doc_id {kind}, license string, dice double")
