"""Vectorised hashing of words and byte windows over Arrow text columns.

Texts arrive in Arrow batches whose values lie back to back in one buffer, so a
whole batch is hashed with a few numpy passes: ``prefix[i]`` is the sum of
``value(byte) * BASE**i`` modulo 2**64, and the hash of any byte range is a
difference of two prefixes, shifted back by the inverse power of its start.
Equal byte strings therefore hash alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 4 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that their order is random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
_LOWER = _VALUES.copy()
_LOWER[65:91] = _VALUES[97:123]
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE)] = True
# White space and ASCII punctuation.
NOT_LETTERS = _IS_SPACE.copy()
NOT_LETTERS[[x for x in range(33, 127) if not chr(x).isalnum()]] = True
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse up to ``n``, kept by the worker."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, CHUNK_BYTES + 1)
        with np.errstate(over="ignore"):
            up = np.concatenate([[np.uint64(1)], np.full(size - 1, BASE)]).cumprod(dtype=np.uint64)
            down = np.concatenate([[np.uint64(1)], np.full(size - 1, BASE_INVERSE)]
                                  ).cumprod(dtype=np.uint64)
        _powers = up, down
    return _powers


class Chunk:
    """Texts ``first .. first + len(starts)`` of a batch, in one byte buffer."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.first = data, first
        self.starts, self.ends = offsets[:-1], offsets[1:]

    def prefix(self, lower: bool = False) -> np.ndarray:
        up, _ = _power_tables(len(self.data))
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER if lower else _VALUES)[self.data] * up[:len(self.data)], out=out[1:])
        return out

    @staticmethod
    def ranges(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges ``[start, end)``."""
        _, down = _power_tables(len(prefix) - 1)
        return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(np.uint64))

    def words(self, between: np.ndarray = _IS_SPACE
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text its first word.

        ``between`` marks the byte values that part words.
        """
        n = len(self.data)
        gap = np.ones(n + 1, dtype=bool)
        gap[:n] = between[self.data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.starts] = True
        edge[n] = True
        before = np.ones(n + 1, dtype=bool)
        before[1:] = gap[:-1]
        start = np.flatnonzero(~gap[:n] & (before[:n] | edge[:n]))
        end = np.flatnonzero(~before[1:] & (gap[1:] | edge[1:])) + 1
        return start, end, np.searchsorted(start, np.append(self.starts, n))


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of about ``size`` bytes, never inside a text.

    Null texts count as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else \
        np.zeros(0, dtype=np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield Chunk(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j


def word_hashes(chunk: Chunk, between: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with A-Z in lower case, and for each text its first word."""
    start, end, first = chunk.words(between)
    return chunk.ranges(chunk.prefix(lower=True), start, end), first


class HashTable:
    """Places of 64-bit keys; most keys that aren't held are told by one look at a bit map."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.bits = max(16, int(len(keys) * 16).bit_length())
        self.seen = np.zeros(1 << self.bits, dtype=bool)
        self.seen[self._slot(keys)] = True

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``keys``, place in the held keys) of equal keys."""
        maybe = np.flatnonzero(self.seen[self._slot(keys)])
        low = np.searchsorted(self.keys, keys[maybe])
        times = np.searchsorted(self.keys, keys[maybe], side="right") - low
        place = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(maybe, times), self.order[place]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words of one text.

    A shorter text gives its whole word sequence as one shingle, a text
    without words none.
    """
    if not len(words):
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        out = out * BASE + words[i:len(words) - width + 1 + i]
    return np.unique(mix(out + np.uint64(width)))


def line_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and place in the text of every line that holds a word.

    White space at both ends of a line and the case of A-Z don't count.
    """
    n = len(chunk.data)
    solid = np.flatnonzero(~_IS_SPACE[chunk.data])
    cuts = np.flatnonzero(chunk.data == 10)
    # A line starts where its text does or after a line feed, and ends before the next start.
    start = np.concatenate([chunk.starts, cuts + 1])
    doc = np.concatenate([np.arange(len(chunk.starts)),
                          np.searchsorted(chunk.starts, cuts, side="right") - 1])
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    end = np.append(start[1:], n)
    place = np.arange(len(start)) - np.searchsorted(doc, doc)
    first, last = np.searchsorted(solid, start), np.searchsorted(solid, end) - 1
    held = first <= last
    first, last, doc, place = solid[first[held]], solid[last[held]], doc[held], place[held]
    return chunk.ranges(chunk.prefix(lower=True), first, last + 1), doc, place
