"""Removal of lines that many documents share, by levelled sorted runs of line hashes.

Every batch of documents is reduced to one row for each distinct line key with
the number of documents that hold it, and written as a run sorted by key. When a
level has gathered ``fan_out`` runs, they merge into one run of the next level,
so a key is rewritten a logarithmic number of times however many batches come.
A batch is cleaned by an anti-join of its lines with the merged runs.

A line's key is the line without ASCII white space at both ends and with A-Z in
lower case, held as a 64-bit hash. Null and empty texts are one empty line; empty
keys are never removed. Each row counts as a document, repeated rows included.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.frames import KEY, per_batch, stored, text_key
from stintwise.llm.texthash import chunks, line_hashes


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Each key once for each text that holds it."""
    found = []
    for chunk in chunks(batch.column(0)):
        key, doc, _ = line_hashes(chunk)
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        first = np.ones(len(key), dtype=bool)
        first[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
        found.append(key[first])
    return pa.record_batch([pa.array(np.concatenate(found).view(np.int64))], ["line"])


def _placed_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Every line with a key: the text's own key, the line's place and its hash."""
    parts = []
    for chunk in chunks(batch.column("text")):
        key, doc, at = line_hashes(chunk)
        parts.append((doc + chunk.first, at, key.view(np.int64)))
    row, at, key = (np.concatenate(x) for x in zip(*parts))
    return pa.record_batch([*(batch.column(k).take(pa.array(row)) for k in KEY),
                            pa.array(at.astype(np.int32)), pa.array(key)], [*KEY, "at", "line"])


class LineRuns:
    """The runs of all batches so far; ``runs`` holds (level, table) pairs."""

    def __init__(self, spark: SparkSession, fan_out: int = 4):
        self.spark, self.fan_out = spark, fan_out
        self.runs: list[tuple[int, DataFrame]] = []

    def add(self, docs: DataFrame, text: str = "text") -> None:
        """Add a batch of documents as a run of level 0, then compact full levels."""
        keys = per_batch(docs.select(text), _document_keys, "line long")
        self._write(0, keys.groupBy("line").agg(F.count("*").alias("n_docs")))
        level = 0
        while len(full := [run for at, run in self.runs if at == level]) >= self.fan_out:
            self.runs = [(at, run) for at, run in self.runs if at != level]
            level += 1
            self._write(level, self._merged(full))

    def _write(self, level: int, counts: DataFrame) -> None:
        self.runs.append((level, stored(counts.sortWithinPartitions("line"), "line-run")))

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        return reduce(DataFrame.unionByName, runs).groupBy("line").agg(
            F.sum("n_docs").alias("n_docs"))

    def common(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches."""
        return self._merged([run for _, run in self.runs]).where(
            F.col("n_docs") >= min_docs).select("line")

    def drop_common(self, docs: DataFrame, min_docs: int, text: str = "text",
                    max_share: float = 1.0) -> DataFrame:
        """``docs`` with common lines taken out of ``text``.

        A text of which common lines make up more than ``max_share`` of the
        characters stays as it is: it is a copy of other documents rather than a
        page with boilerplate. Adds ``n_lines``, ``n_common`` (common lines, dropped
        or not) and ``n_dropped``; columns of these names are replaced.
        """
        docs = docs.drop("n_lines", "n_common", "n_dropped").select("*", *text_key(F.col(text)))
        placed = per_batch(docs.select(*KEY, F.col(text).alias("text")), _placed_keys,
                           "_t1 long, _t2 long, at int, line long")
        dropped = (placed.join(self.common(min_docs), "line")
                   .groupBy(*KEY).agg(F.collect_set("at").alias("_at")))
        cut = _without_lines(max_share)
        return (docs.join(dropped, KEY, "left")
                .withColumn("_cut", F.when(F.col("_at").isNotNull(), cut(F.col(text), F.col("_at"))))
                .withColumn("n_lines", F.size(lines(F.col(text))).cast("long"))
                .withColumn("n_common", F.coalesce(F.array_size("_at"), F.lit(0)).cast("long"))
                .withColumn("n_dropped", F.when(F.col("_cut").isNull(), 0)
                            .otherwise(F.size("_at")).cast("long"))
                .withColumn(text, F.coalesce("_cut", text))
                .drop("_at", "_cut", *KEY))


def _without_lines(max_share: float):
    """A function of texts and line places: the text without them, or null to leave it."""
    @F.udf("string", useArrow=True)
    def cut(text: str | None, places: list[int] | None) -> str | None:
        if places is None:
            return None
        gone, held = set(places), text.split("\n")
        if sum(len(held[i]) for i in gone) > max_share * sum(map(len, held)):
            return None
        return "\n".join(line for i, line in enumerate(held) if i not in gone)

    return cut


def drop_common_lines(docs: DataFrame, min_docs: int = 10, max_share: float = 1.0) -> DataFrame:
    """Clean one closed collection: its own lines are the only batch."""
    runs = LineRuns(docs.sparkSession)
    runs.add(docs)
    return runs.drop_common(docs, min_docs, max_share=max_share)
