"""A function of pieces of text, computed once for each distinct piece of a corpus.

Documents are dealt into blocks of some megabytes. Each block lists its distinct chunks
(say, its words); every chunk that occurs in any block is worked on once, and the values go
back to the blocks, whose documents take them over by position. What is shuffled besides
the texts are sorted, compressed lists of distinct chunks, many times shorter than the
texts, and a word that all documents hold counts once a block.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import stored

BLOCK_BYTES = 16 << 20
SHARE_BYTES = 128 << 20


def in_blocks(docs: DataFrame, by: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``_block``, hash-partitioned by it.

    Documents that differ in ``by`` fall into different blocks; a large group has as
    many blocks as its texts fill. The block follows from the document's own id and
    text, so that a task that runs again makes the same blocks.
    """
    size = F.sum(F.octet_length("text") + 64)
    if by:
        # Small sizes are broadcast by Spark's own threshold; beyond it, the join shuffles.
        sizes = stored(docs.groupBy(*by).agg(F.ceil(size / block_bytes).alias("_blocks")), "sizes")
        docs = docs.join(sizes, by)
    else:
        least = 4 * docs.sparkSession.sparkContext.defaultParallelism
        docs = docs.withColumn("_blocks", F.lit(max(total_bytes(docs) // block_bytes + 1, least)))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.col("_blocks"))
    return docs.withColumn("_block", F.xxhash64(*by, place)).drop("_blocks").repartition("_block")


def total_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _packed(strings: Iterable[str]) -> bytes:
    return zlib.compress(" ".join(strings).encode(), 4)


def _unpacked(data: bytes) -> list[str]:
    return zlib.decompress(data).decode().split(" ")


def apply_once(blocks: DataFrame, n_shares: int, split: Callable[[str], list[str]],
               work: Callable[[list[str]], list[str]],
               build: Callable[[pa.Table, list[np.ndarray], list[str]], pa.Table],
               schema: str) -> DataFrame:
    """``build(documents, chunks, values)`` for each block of ``in_blocks``.

    ``split`` cuts a text into chunks and ``work`` gives a value for each of a list of
    distinct chunks. Neither chunks nor values hold spaces. ``chunks`` has the numbers of
    each document's chunks in ``values``. Texts are not null. The distinct chunks are worked
    on in ``n_shares`` shares.
    """
    def shared(chunks: Iterable[str]) -> dict[int, list[str]]:
        """Chunks by share, in an order that doesn't depend on that of the documents."""
        shares = defaultdict(list)
        for chunk in chunks:
            shares[zlib.crc32(chunk.encode()) % n_shares].append(chunk)
        for chunks in shares.values():
            chunks.sort()
        return shares

    def listed(block: pa.Table) -> pa.Table:
        found: set[str] = set()
        for text in block["text"]:
            found.update(split(text.as_py()))
        shares = shared(found)
        return pa.table({"_block": pa.repeat(block["_block"][0], len(shares)),
                         "share": pa.array(shares, pa.int32()),
                         "chunks": pa.array(map(_packed, shares.values()), pa.binary())})

    def worked(share: pa.Table) -> pa.Table:
        lists = [_unpacked(x.as_py()) for x in share["chunks"]]
        once = list(set().union(*lists))
        value = dict(zip(once, work(once)))
        return pa.table({
            "_block": share["_block"], "share": share["share"],
            "work": pa.array((_packed(map(value.__getitem__, x)) for x in lists), pa.binary())})

    def built(block: pa.Table, done: pa.Table) -> pa.Table:
        number = defaultdict(count().__next__)
        chunks = [np.fromiter(map(number.__getitem__, split(text.as_py())), np.int32)
                  for text in block["text"]]
        shares, value = shared(number), {}
        for share, work in zip(done["share"].to_pylist(), done["work"]):
            value.update(zip(shares[share], _unpacked(work.as_py())))
        values = [value[chunk] for chunk in number]
        del number, shares, value  # a large part of the memory that a block takes
        return build(block, chunks, values)

    # Both uses of the blocks have the same columns, so that one exchange serves them.
    done = (blocks.groupBy("_block")
            .applyInArrow(listed, "_block long, share int, chunks binary")
            .groupBy("share").applyInArrow(worked, "_block long, share int, work binary"))
    return blocks.groupBy("_block").cogroup(done.groupBy("_block")).applyInArrow(built, schema)


def n_shares(docs: DataFrame) -> int:
    """Shares of the distinct chunks, so many that one fits a task's memory."""
    return total_bytes(docs) // SHARE_BYTES + 2 * docs.sparkSession.sparkContext.defaultParallelism


def gathered(starts: np.ndarray, sizes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Places of the lists ``numbers``, one after the other, in an array that holds all
    lists back to back; ``starts`` and ``sizes`` say where."""
    taken = sizes[numbers]
    before = np.cumsum(taken) - taken
    return np.repeat(starts[numbers] - before, taken) + np.arange(taken.sum())
