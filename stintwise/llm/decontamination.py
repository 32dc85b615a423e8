"""Benchmark passages in training documents, found by spaced seeds.

A seed is a fixed mask over ``SPAN`` neighbouring words that ignores some of them, so
a passage with replaced words still shares seeds with its source. Seeds of all
documents are looked up among those of the benchmark items. Around each hit, document
and item are laid side by side word by word; a match is a stretch of ``STRETCH`` words
(or the whole of a shorter item) of which at least four fifths are equal. An item of
fewer than ``SPAN`` words has no seeds; it matches a whole line or text with just its
words, so that a common phrase inside a sentence isn't taken for it.

Words are compared in lower case and without ASCII punctuation. Items are looked up
in blocks of ``BLOCK_WORDS`` words, each against all documents, so the table that a
task holds is bounded whatever the size of the benchmark. Null texts and texts without
words match nothing. Repeated rows are reported each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import per_batch, text_key
from stintwise.llm.texthash import BASE, NOT_LETTERS, Chunk, HashTable, chunks, mix, word_hashes

SPAN = 8
MASKS = ((0, 1, 3, 4, 7), (0, 2, 3, 6, 7), (0, 1, 2, 3, 4))
STRETCH = 20
PERCENT = 80
BLOCK_WORDS = 200_000


def _seeds(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    n = max(0, len(words) - SPAN + 1)
    out = np.zeros(n, dtype=np.uint64)
    for at in mask:
        out = out * BASE + words[at:at + n]
    return mix(out)


def _sequences(words: np.ndarray, start: np.ndarray, length: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of those of the given stretches that have 1 to ``SPAN - 1`` words, and which."""
    which = np.flatnonzero((length > 0) & (length < SPAN))
    start, length = start[which], length[which]
    out = length.astype(np.uint64)
    for i in range(SPAN - 1):
        open_ = i < length
        out[open_] = out[open_] * BASE + words[start[open_] + i]
    return mix(out), which


class Items:
    """The words of some benchmark items and a table of their seeds."""

    def __init__(self, texts: list[str]):
        found = [word_hashes(c, NOT_LETTERS) for c in chunks(pa.array(texts, pa.string()))]
        self.words = np.concatenate([words for words, _ in found])
        length = np.concatenate([np.diff(first) for _, first in found])
        self.ends = np.cumsum(length)
        self.starts = self.ends - length
        place = np.arange(max(0, len(self.words) - SPAN + 1))
        item = np.searchsorted(self.ends, place, side="right")
        self.place = place[place + SPAN <= self.ends[item]] if len(place) else place
        self.item = np.searchsorted(self.ends, self.place, side="right")
        self.tables = [HashTable(_seeds(self.words, mask)[self.place]) for mask in MASKS]
        keys, self.short = _sequences(self.words, self.starts, length)
        self.whole = HashTable(keys)


def _longest_match(equal: np.ndarray) -> int:
    """Equal words in the stretches that pass; 0 if none does."""
    width = min(STRETCH, len(equal))
    sums = np.cumsum(np.append(0, equal))
    passing = np.flatnonzero(100 * (sums[width:] - sums[:-width]) >= PERCENT * width)
    if not len(passing):
        return 0
    covered = np.zeros(len(equal) + 1, dtype=np.int64)
    np.add.at(covered, passing, 1)
    np.add.at(covered, passing + width, -1)
    return int(equal[np.cumsum(covered)[:-1] > 0].sum())


def _whole_matches(chunk: Chunk, words: np.ndarray, first: np.ndarray, items: Items
                   ) -> Iterator[tuple[int, int]]:
    """(text, item) where a line or the whole text has just the words of a short item."""
    begins, _, _ = chunk.words(NOT_LETTERS)
    breaks = np.searchsorted(begins, np.flatnonzero(chunk.data == 10))
    edges = np.unique(np.concatenate([first, breaks]))
    start = np.concatenate([edges[:-1], first[:-1]])
    keys, which = _sequences(words, start, np.concatenate([np.diff(edges), np.diff(first)]))
    at, item = items.whole.find(keys)
    # Texts without words begin where the next one does; the last that begins there has them.
    text = np.searchsorted(first[:-1], start[which[at]], side="right") - 1
    yield from zip(text.tolist(), items.short[item].tolist())


def _matches(texts: pa.Array, items: Items) -> list[tuple[int, int, int]]:
    """(row, item, equal words) of every match."""
    out: dict[tuple[int, int], int] = {}
    for chunk in chunks(texts):
        words, first = word_hashes(chunk, NOT_LETTERS)
        hits = [table.find(_seeds(words, mask)) for mask, table in zip(MASKS, items.tables)]
        at, seed = (np.concatenate(x) for x in zip(*hits))
        item = items.item[seed]
        # Where the item's first word would lie; one comparison for each such place.
        begin = at - (items.place[seed] - items.starts[item])
        doc = np.searchsorted(first, at, side="right") - 1
        for d, i, b in np.unique(np.stack([doc, item, begin], axis=1), axis=0).tolist():
            source = items.words[items.starts[i]:items.ends[i]]
            low, high = max(b, first[d]), min(b + len(source), first[d + 1])
            equal = np.zeros(len(source), dtype=bool)
            equal[low - b:high - b] = words[low:high] == source[low - b:high - b]
            if n := _longest_match(equal):
                key = d + chunk.first, i
                out[key] = max(n, out.get(key, 0))
        if len(items.short):
            for d, i in _whole_matches(chunk, words, first, items):
                out[d + chunk.first, i] = int(items.ends[i] - items.starts[i])
    return [(row, item, n) for (row, item), n in out.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, n_equal, n_item) of the documents that hold benchmark passages.

    ``n_equal`` counts the equal words of the matching stretches, ``n_item`` the
    item's words.
    """
    light = docs.select("doc_id", F.lower("text").alias("text"))
    kind = light.schema["doc_id"].dataType.simpleString()
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {item_kind}, n_equal long, n_item long"

    def search(ids: list, texts: list[str]) -> DataFrame:
        held: list[Items] = []

        def found(batch: pa.RecordBatch) -> pa.RecordBatch | None:
            if not held:
                held.append(Items(texts))
            rows = _matches(batch.column("text"), held[0])
            if not rows:
                return None
            row, item, n = zip(*rows)
            length = (held[0].ends - held[0].starts)[list(item)]
            return pa.record_batch([batch.column("doc_id").take(pa.array(row)),
                                    pa.array([ids[i] for i in item]), pa.array(n), length],
                                   ["doc_id", "item_id", "n_equal", "n_item"])

        return per_batch(light, found, schema)

    parts, ids, texts, size = [], [], [], 0
    for row in benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null").distinct(
            ).toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += row.text.count(" ") + 1
        if size >= BLOCK_WORDS:
            parts.append(search(ids, texts))
            ids, texts, size = [], [], 0
    if texts or not parts:
        parts.append(search(ids, texts))
    return reduce(DataFrame.unionByName, parts)


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage."""
    key = F.concat_ws(":", *text_key(F.col("text")))
    keyed = docs.withColumn("_key", key)
    found = contaminated(keyed.select(F.col("_key").alias("doc_id"), "text"), benchmark)
    return keyed.join(found.select(F.col("doc_id").alias("_key")).distinct(), "_key",
                      "left_anti").drop("_key")
