"""Removal of long repeated passages by a family of sampled suffix indexes.

Every byte covered by a ``LENGTH``-byte string that starts anywhere else in the
collection, too, is removed. A plain suffix array holds a suffix for each byte. Here
a batch keeps those suffixes only that start at an anchor: the least hashed ``GRAM``
bytes inside some ``LENGTH``-byte string. Equal strings have the same anchor at the
same place, so no match is lost, and about one suffix in seventy is left. In a run,
suffixes are sorted by their first ``GRAM`` bytes' hash, where equal beginnings are
neighbours, and each beginning keeps how often it occurs. Runs of about equal size
merge, so there are logarithmically many.

A scan of the merged runs finds the beginnings that occur again. The strings around
them are compared in groups of up to ``GROUP`` neighbours. Those of a group that occurs
again as a whole are all repeated, and none is where the bytes that they have in common
don't occur again. Only strings of the other groups are compared one by one.

Texts are UTF-8 bytes; null is empty. Matches never cross documents. Repeated rows
and copies are documents of their own, so they remove each other's long strings.
Bytes left of a cut character are kept, which is why the result is binary. A text is
known by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.frames import in_map, key_map, may_hold, per_batch, stored
from stintwise.llm.texthash import BASE, Chunk, chunks, mix

LENGTH = 200
GRAM = 64
GROUP = 32
# Some ten numbers of 8 bytes are held for each byte of a chunk.
CHUNK_BYTES = 1 << 20


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` neighbours, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


class Anchors:
    """The anchors of a chunk; each stands for the strings at ``start .. start + n``."""

    def __init__(self, chunk: Chunk):
        size = len(chunk.data)
        self.prefix = chunk.prefix()
        if size < LENGTH:
            self.doc = self.at = self.start = self.n = np.zeros(0, dtype=np.int64)
            self.gram = np.zeros(0, dtype=np.uint64)
            return
        places = np.arange(size - GRAM + 1)
        gram = chunk.ranges(self.prefix, places, places + GRAM)
        # The place in the lowest bits decides between equal grams: the first one counts.
        mask = np.uint64((1 << int(size).bit_length()) - 1)
        anchor = (_least((gram & ~mask) | places.astype(np.uint64), LENGTH - GRAM + 1)
                  & mask).astype(np.int64)
        lengths = chunk.ends - chunk.starts
        ends = np.repeat(chunk.ends, lengths)[:len(anchor)]
        string = np.flatnonzero(np.arange(len(anchor)) + LENGTH <= ends)
        anchor = anchor[string]
        new = np.ones(len(string), dtype=bool)
        new[1:] = anchor[1:] != anchor[:-1]
        first = np.flatnonzero(new)
        self.at, self.start = anchor[first], string[first]
        self.n = np.diff(np.append(first, len(string)))
        self.doc = np.searchsorted(chunk.ends, self.at, side="right")
        self.gram = gram[self.at]


class Groups:
    """The strings of a chunk in groups ``start .. start + n``, cut alike around equal anchors.

    ``core`` stands for the bytes that all strings of a group have in common, ``around`` for
    those that any of them has. ``seen`` is a map of the anchors to take, by default all.
    """

    def __init__(self, chunk: Chunk, seen: np.ndarray | None = None):
        a = Anchors(chunk)
        taken = np.arange(len(a.at)) if seen is None else np.flatnonzero(in_map(seen, a.gram))
        # How far before the anchor a string starts decides on its group.
        far = a.at[taken] - a.start[taken]
        near = far - a.n[taken] + 1
        count = far // GROUP - near // GROUP + 1
        each = np.repeat(np.arange(len(taken)), count)
        group = far[each] // GROUP - (np.arange(len(each)) - np.repeat(np.cumsum(count) - count,
                                                                       count))
        first = np.minimum(far[each], group * GROUP + GROUP - 1)
        at, self.doc, self.prefix = a.at[taken][each], a.doc[taken][each], a.prefix
        self.start = at - first
        self.n = first - np.maximum(near[each], group * GROUP) + 1
        begin = at - group * GROUP
        self.core = mix(chunk.ranges(self.prefix, begin, begin + LENGTH - GROUP + 1)
                        + group.astype(np.uint64) * BASE)
        self.around = mix(chunk.ranges(self.prefix, self.start, self.start + self.n + LENGTH - 1)
                          + first.astype(np.uint64) * BASE)


def _gram_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    grams = [Anchors(chunk).gram for chunk in chunks(batch.column("text"), CHUNK_BYTES)]
    return pa.record_batch([pa.array(np.concatenate(grams).view(np.int64))], ["gram"])


def _group_rows(seen: np.ndarray) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """A function that lists the groups around the anchors of a map."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for chunk in chunks(batch.column("text"), CHUNK_BYTES):
            g = Groups(chunk, seen)
            parts.append((g.doc + chunk.first, g.start - chunk.starts[g.doc], g.n,
                          g.core.view(np.int64), g.around.view(np.int64)))
        row, start, n, core, around = (np.concatenate(x) for x in zip(*parts))
        return pa.record_batch([batch.column("key").take(pa.array(row)), pa.array(start),
                                pa.array(n.astype(np.int16)), pa.array(core), pa.array(around)],
                               ["key", "start", "n", "core", "around"])

    return rows


def _string_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Hashes of all strings in the chosen groups."""
    parts = []
    marks = batch.column("marks").flatten()
    starts, is_open = (marks.field(x).to_numpy(zero_copy_only=False) for x in ("start", "open"))
    counts = np.asarray(batch.column("marks").value_lengths())
    ends = np.append(0, np.cumsum(counts))
    for chunk in chunks(batch.column("text"), CHUNK_BYTES):
        g = Groups(chunk)
        last = chunk.first + len(chunk.starts)
        marked = slice(ends[chunk.first], ends[last])
        # Every mark is a group's start.
        take = np.searchsorted(g.start, np.repeat(chunk.starts, counts[chunk.first:last])
                               + starts[marked])
        size = g.n[take]
        string = np.repeat(g.start[take] - np.cumsum(size) + size, size) + np.arange(size.sum())
        doc = np.repeat(g.doc[take], size)
        parts.append((doc + chunk.first, string - chunk.starts[doc],
                      np.repeat(is_open[marked], size),
                      chunk.ranges(g.prefix, string, string + LENGTH).view(np.int64),
                      np.repeat(g.around[take], size).view(np.int64)))
    row, start, is_open, string, around = (np.concatenate(x) for x in zip(*parts))
    return pa.record_batch([batch.column("key").take(pa.array(row)), pa.array(start),
                            pa.array(is_open), pa.array(string), pa.array(around)],
                           ["key", "start", "open", "string", "around"])


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    return docs.select(F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("key"),
                       F.col(text).alias("text"))


class SuffixFamily:
    """The runs of all batches so far, (size, table) each, and the batches' texts."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.runs: list[tuple[int, DataFrame]] = []
        self.batches: list[DataFrame] = []

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Index a batch, then merge the smallest runs while two are of about equal size."""
        self.batches.append(_keyed(docs, text))
        grams = per_batch(self.batches[-1].select("text"), _gram_rows, "gram long")
        self._write([grams.withColumn("times", F.lit(1).cast("long"))])
        while len(self.runs) > 1 and self.runs[-2][0] < 2 * self.runs[-1][0]:
            pair = [self.runs.pop()[1], self.runs.pop()[1]]
            self._write(pair)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy("gram").agg(
            F.sum("times").alias("times"))

    def _write(self, runs: list[DataFrame]) -> None:
        run = stored(self._merged(runs).sortWithinPartitions("gram"), "suffix-run")
        self.runs.append((run.count(), run))
        self.runs.sort(key=lambda run: -run[0])

    def repeated(self) -> DataFrame:
        """(key, spans) of the texts with repeated strings; spans are [start, end) in bytes."""
        texts = reduce(DataFrame.unionByName, self.batches)
        runs = [run for _, run in self.runs]
        again = (runs[0] if len(runs) == 1 else self._merged(runs)).where("times > 1")
        groups = stored(per_batch(texts, _group_rows(key_map(again, "gram")),
                                  "key long, start long, n short, core long, around long"),
                        "string-groups")
        cores = groups.groupBy("core").agg(
            F.count("*").alias("times"), (F.min("around") == F.max("around")).alias("alike")).where(
            "times > 1").drop("times")
        shared = stored(groups.join(cores, "core").drop("core"), "shared-groups")
        # Of groups that occur as a whole again, one stands for all.
        differing = shared.where("not alike").groupBy("around").agg(
            (F.count("*") == 1).alias("open"), F.min(F.struct("key", "start")).alias("first"))
        marks = shared.join(differing, "around", "left").select(
            "key", "start", "n", F.coalesce("open", F.lit(False)).alias("open"),
            F.coalesce(F.struct("key", "start") == F.col("first"), F.lit(False)).alias("chosen"))
        marks = stored(marks.groupBy("key").agg(F.collect_set(
            F.struct("start", "n", "open", "chosen")).alias("marks")), "marks")
        chosen = marks.select("key", F.filter("marks", lambda m: m["chosen"]).alias("marks")).where(
            F.size("marks") > 0)
        strings = stored(per_batch(
            texts.where(may_hold(key_map(chosen, "key"), F.col("key"))).join(chosen, "key"),
            _string_rows,
            "key long, start long, open boolean, string long, around long"), "strings")
        twice = strings.groupBy("string").agg(
            F.min("around").alias("low"), F.max("around").alias("high")).where(
            "low <> high").select("string")
        single = strings.where("open").join(twice, "string").groupBy("key").agg(
            F.collect_set("start").alias("starts"))
        whole = marks.select("key", F.filter("marks", lambda m: ~m["open"]).alias("marks"))
        return per_batch(whole.join(single, "key", "left"), _span_rows,
                         "key long, spans array<struct<start: long, end: long>>").where(
            F.size("spans") > 0)


def _span_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Maximal runs of bytes that repeated strings cover."""
    marks, single = batch.column("marks"), batch.column("starts")
    rows = np.arange(batch.num_rows)
    of_marks, of_single = (np.repeat(rows, np.asarray(x.value_lengths().fill_null(0)))
                           for x in (marks, single))
    start, n = (marks.flatten().field(x).to_numpy(zero_copy_only=False) for x in ("start", "n"))
    alone = single.flatten().to_numpy(zero_copy_only=False)
    row = np.concatenate([of_marks, of_single])
    start = np.concatenate([start, alone]).astype(np.int64)
    end = start + LENGTH - 1 + np.concatenate([n, np.ones(len(alone))]).astype(np.int64)
    order = np.lexsort((start, row))
    row, start, end = row[order], start[order], end[order]
    # Texts lie behind each other, with a gap, so that one pass joins the ranges of all.
    shift = row * (end.max(initial=0) + 1)
    reach = np.maximum.accumulate(end + shift)
    new = np.ones(len(row), dtype=bool)
    new[1:] = start[1:] + shift[1:] > reach[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row))[:len(first)] - 1
    spans = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((reach - shift)[last])],
                                       ["start", "end"])
    ends = np.searchsorted(row[first], np.arange(batch.num_rows + 1)).astype(np.int32)
    return pa.record_batch([batch.column("key"), pa.ListArray.from_arrays(pa.array(ends), spans)],
                           ["key", "spans"])


def _kept(text: Column, spans: Column) -> Column:
    """The bytes of a text outside its spans."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(text)
                                                                     .cast("long")))
    pieces = F.zip_with(starts, ends, lambda a, b: F.hex(F.substring(
        text.cast("binary"), a.cast("int") + 1, (b - a).cast("int"))))
    return F.unhex(F.array_join(pieces, ""))


def cut_repeated(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``removed`` (spans in bytes) and ``kept_bytes``, of one closed collection."""
    family = SuffixFamily(docs.sparkSession)
    family.add(docs, text)
    value = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.drop("removed", "kept_bytes").withColumn("_key", F.xxhash64(value))
    spans = stored(family.repeated().select(F.col("key").alias("_key"),
                                            F.col("spans").alias("removed")), "spans")
    # Texts that surely have no spans aren't shuffled.
    cut = may_hold(key_map(spans, "_key"), F.col("_key"))
    whole = keyed.where(~cut).withColumn("removed", F.lit(None).cast(spans.schema["removed"].dataType))
    return (keyed.where(cut).join(spans, "_key", "left").unionByName(whole).drop("_key")
            .withColumn("kept_bytes", F.when(F.col("removed").isNull(), value.cast("binary"))
                        .otherwise(_kept(value, F.col("removed")))))
