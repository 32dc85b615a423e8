"""Preparation of a training corpus in stages, each written before the next one reads it.

    python -c "import corpus_pipeline, stintwise; \\
        corpus_pipeline.run(stintwise.build_session(), '/data/corpus').write.parquet('/data/mix')"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm import (decontamination, line_runs, mixing, near_duplicates, quality_ledger)
from stintwise.llm.frames import KEY, read, stored, text_key


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality_ledger.measure(docs).where(quality_ledger.passes("v1")).select(*docs.columns)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that ten of them share.

    Copies consist of such lines, too. So a text that is mostly shared lines stays whole if
    it is a near-duplicate of another such text, and the next stage keeps one of them. Null
    and empty texts stay as they are, repeated rows count as copies, and a document left
    without any line stays with an empty text.
    """
    runs = line_runs.LineRuns(spark)
    runs.add(docs)
    cleaned = stored(runs.drop_common(docs, min_docs=10, max_share=0.5), "mostly-own-lines")
    done = cleaned.where("n_dropped = n_common")
    shared = cleaned.where("n_dropped < n_common")
    groups = near_duplicates.near_duplicates(shared)
    alone = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n = 1")
    single = groups.join(alone, "component_id").select(F.col("doc_id").alias("_id"), *KEY)
    keyed = shared.select("*", *text_key(F.col("text")))
    is_single = [F.col("_id") == F.col("doc_id"), *(keyed[k] == single[k] for k in KEY)]
    copies = keyed.join(single, is_single, "left_anti").drop(*KEY)
    pages = runs.drop_common(keyed.join(single, is_single, "left_semi").drop(*KEY), min_docs=10)
    return done.unionByName(copies).unionByName(pages).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.unique_documents(docs).select(*docs.columns)


def benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.without_contaminated(docs, read(spark, sf_dir, "benchmark")).select(
        *docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, with the words taken from each."""
    return mixing.mixed_documents(docs)


STAGES = [("quality rules", quality), ("common lines", lines), ("near-duplicates", duplicates),
          ("benchmark passages", benchmarks), ("source mix", mixture)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under a folder."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
