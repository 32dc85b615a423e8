"""The text operators applied to the tables under a folder, with production settings.

Each function returns one row for each document or page, or one for each finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm import (decontamination, licenses, line_runs, long_matches, mixing,
                           near_duplicates, personal_data, quality_ledger, sentence_pieces,
                           source_audit, toxicity, vector_codes)
from stintwise.llm.frames import read


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles have a similarity of 0.85 or more."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"), width=3,
                                           percent=85).select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "component_id", "kept")


def quality_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdicts of the quality rules."""
    ledger = quality_ledger.measure(read(spark, root, "documents"))
    base = ~quality_ledger.passes("base")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", base.alias("base_failed"),
                         (~base & quality_ledger.passes("v1")).alias("kept"), "failures")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing strings of 200 bytes that occur twice leaves of each document."""
    removed = F.coalesce("removed", F.expr("cast(array() as array<struct<start: long, end: long>>)"))
    size = F.aggregate(removed, F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return long_matches.cut_repeated(read(spark, root, "documents")).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        size.alias("n_removed"), F.size(removed).cast("long").alias("n_spans"),
        _sha256(F.col("kept_bytes")).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of the training."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read(spark, root, "labels").select("doc_id", "toxic").distinct()
    labelled = docs.where(~held_out).select("doc_id", "text").join(labels, "doc_id")
    return toxicity.score(docs, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Places of personal data in every document."""
    found = personal_data.personal_data(read(spark, root, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(personal_data.KINDS[:-1])]
    return found.select("doc_id", *counts,
                        _sha256(personal_data.written(F.col("base"))).alias("base_sha256"),
                        personal_data.written(F.concat("base", "added")).alias("spans"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contaminated(read(spark, root, "documents"),
                                        read(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.license_notices(read(spark, root, "documents"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """What removing lines that ten documents share leaves of each document."""
    return line_runs.drop_common_lines(read(spark, root, "documents"), min_docs=10).select(
        "doc_id", "n_lines", "n_dropped",
        _sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    return mixing.mix(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def vector_codes_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Codes of eight digits for every embedding, and how far they are off."""
    return vector_codes.compress(read(spark, root, "embeddings"))


def piece_digests(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number and hash of every document's SentencePiece ids, and the hash of their text.

    ``model`` is the path of a model file, by default the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    loaded = sentence_pieces.load_model(
        model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = sentence_pieces.encode(read(spark, root, "documents"), loaded, ("packed", "text"))
    return encoded.select(
        "doc_id", (F.octet_length("packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), _sha256(F.col("text")).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How the words of each source differ from those of the others in its language."""
    return source_audit.divergence(read(spark, root, "documents"))
