"""Mixing of sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots of ``BLOCK`` words. Slot *i* goes to the source in
whose stretch of the cumulative targets the *i*-th golden-ratio point falls, so
every stretch of the sequence holds the sources in about their target shares. The
documents of a source stand in a fixed random order, word after word; its slots,
numbered in turn, take the blocks of that row of words one after another, and
start over at its end.

Null and empty texts have no words and are never taken. Rows without a source are
a source of their own. Repeated rows count as documents of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.frames import KEY, per_batch, running_sum, stored, text_key
from stintwise.llm.texthash import chunks

BLOCK = 128
MOST_PASSES = 2
GOLDEN = 0.6180339887498949
RANGES = 1024


def _sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
    first = [chunk.words()[2] for chunk in chunks(batch.column("text"))]
    size = pa.array(np.concatenate([np.diff(x) for x in first]).astype(np.int64))
    kept = batch.drop_columns(["text"])
    return pa.record_batch([*kept.columns, size], [*kept.schema.names, "size"])


def documents_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) and the key of the text, one row for each document."""
    light = docs.select("doc_id", "source", *text_key(F.col("text")), "text")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in light.schema
                       if f.name != "text")
    return per_batch(light, _sizes, f"{schema}, size long")


def cyclic_weights(sources: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """Give the sources, one row each, the weights of a cycle in code-point order, null last."""
    at = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(F.array(*map(F.lit, cycle)), at % len(cycle)))


def targets(sources: DataFrame, share: float) -> DataFrame:
    """Words to take from each source, from its ``source_size`` and ``weight``.

    The sources share ``share`` times all words by weight. One that would pass
    ``MOST_PASSES`` times its size stops there, and the rest share what is left.
    """
    cap = F.col("source_size") * MOST_PASSES
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, n_capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        row = sources.agg(F.sum(F.when(full, cap)).alias("taken"), F.count_if(full).alias("n"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if row.n == n_capped or not row.open:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level)
                                      .cast("double"))
        level, n_capped = (total - (row.taken or 0)) / row.open, row.n


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: ``slot``, its ``source`` and its number ``turn`` in the source.

    The golden-ratio points meet the sources' stretches by equal range of [0, 1), so
    that many sources need no comparison with every point.
    """
    all_words = sources.agg(F.sum("target")).first()[0] or 0
    n_slots = max(1, round(all_words / BLOCK))
    earlier = Window.orderBy("_source").rowsBetween(Window.unboundedPreceding, 0)
    stretches = (sources.where("target > 0").withColumn("end", F.sum("target").over(earlier))
                 .select("_source", ((F.col("end") - F.col("target")) / all_words).alias("low"),
                         (F.col("end") / all_words).alias("high"))
                 .withColumn("range", F.explode(F.sequence(
                     F.floor(F.col("low") * RANGES), F.floor(F.col("high") * RANGES)))))
    slots = (sources.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
             .withColumn("point", (F.col("slot") + 0.5) * GOLDEN % 1.0)
             .withColumn("range", F.floor(F.col("point") * RANGES)))
    placed = slots.join(stretches, "range").where("point >= low and point < high")
    placed = placed.select("_source", "slot", (F.col("slot") / n_slots).alias("at"),
                           F.lit(1).alias("one"))
    return running_sum(placed, ["_source"], ["at"], "one", "turn", RANGES).select(
        "_source", "slot", "turn")


def mix(docs: DataFrame, share: float = 1.5, cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Words that the mix takes from each document.

    Returns one row for each document: the columns of ``documents_sizes``,
    ``source_size``, ``target`` of the source, and ``taken``, repeats counted.
    """
    # Sources are compared as text that also stands for null.
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(documents_sizes(docs).withColumn("_source", named), "mix-sizes")
    totals = sized.groupBy("source", "_source").agg(F.sum("size").alias("source_size"))
    sources = stored(targets(cyclic_weights(totals, cycle), share), "mix-sources")

    order = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", *KEY), 11) / float(1 << 53)
    laid = stored(running_sum(sized.withColumn("_order", order), ["_source"],
                              ["_order", "doc_id", *KEY, "size"], "size", "start", RANGES)
                  .join(sources.select("_source", "source_size", "target"), "_source"), "mix-order")

    # A document's words in each pass over its source, cut where blocks end.
    passes = (laid.where("size > 0")
              .withColumn("from", F.explode(F.expr(
                  f"transform(sequence(0, {MOST_PASSES - 1}), p -> start + p * source_size)")))
              .withColumn("turn", F.explode(F.expr(
                  f"sequence(`from` div {BLOCK}, (`from` + size - 1) div {BLOCK})"))))
    words = F.least(F.col("from") + F.col("size"), (F.col("turn") + 1) * BLOCK) - F.greatest(
        F.col("from"), F.col("turn") * BLOCK)
    taken = (passes.select("_source", "start", "size", "turn", words.alias("words"))
             .join(schedule(sources), ["_source", "turn"])
             .groupBy("_source", "start", "size").agg(F.sum("words").alias("taken")))
    return (laid.join(taken, ["_source", "start", "size"], "left")
            .select("doc_id", "source", *KEY, "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, share: float = 1.5,
                    cycle: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """The documents that the mix takes words from, with ``size``, ``target`` and ``taken``.

    Repeated rows get the mean of what is taken from them.
    """
    taken = mix(docs, share, cycle).groupBy(F.col("doc_id").alias("_id"), *KEY).agg(
        F.first("size").alias("size"), F.first("target").alias("target"),
        F.expr("sum(taken) div count(*)").alias("taken")).where("taken > 0").alias("k")
    keyed = docs.drop("size", "target", "taken").select("*", *text_key(F.col("text"))).alias("d")
    same = [F.col(f"d.{k}") == F.col(f"k.{k}") for k in KEY]
    return keyed.join(taken, [*same, F.col("d.doc_id").eqNullSafe(F.col("_id"))]).select(
        *[F.col(f"d.`{c}`") for c in keyed.columns if c not in KEY],
        "k.size", "k.target", "k.taken")
