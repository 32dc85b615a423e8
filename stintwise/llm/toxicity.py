"""Toxicity scores from two Kneser-Ney language models, a toxic and an ordinary one.

Both classes count which words follow which. A word's own probability in a class comes
from the number of different words it follows there, discounted and filled up from the
counts of both classes together; a pair of words adds its discounted count, and the
weight of the fall-back after a word is shared, too. Rare terms count, but say little
about either class. A text's score compares its two log-likelihoods per word; a
logistic curve, fitted on labelled texts that the models haven't seen, turns that into
a probability.

Every labelled text counts. The model's terms, words and pairs, are as many as the
texts hold, so only the ``MOST_HELD`` most frequent ones are held by every task; the
rest are joined to the documents' terms. ``MOST_TEXTS`` bounds the texts that fit the
curve; they are chosen by hash (copies of one text count as one choice). Null and empty
texts get the score of a text that says nothing. Repeated labels of one text count once
each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import in_map, key_map, per_batch, stored
from stintwise.llm.texthash import BASE, NOT_LETTERS, Chunk, HashTable, chunks, mix, word_hashes

MOST_TEXTS = 5_000
MOST_HELD = 1_000_000
DISCOUNT = 0.75
# What each word, pair and first word of a pair is taken to have been seen before, divided
# between the classes like all texts; so a single sighting weighs little.
WORD_PRIOR = 5
PAIR_PRIOR = 20
CONTEXT_PRIOR = 100
FEATURES = ["per_word", "strength", "peak"]


def _neighbours(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word, the one before it, and for each text its first word; 0 stands before that."""
    words, first = word_hashes(chunk, NOT_LETTERS)
    before = np.append(np.uint64(0), words[:-1])[:len(words)]
    before[first[:-1][first[:-1] < len(words)]] = 0
    return before, words, first


def _pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """(toxic, before, word) of neighbouring words."""
    toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int32)
    before, word, kind = [], [], []
    for chunk in chunks(batch.column("text")):
        last, words, first = _neighbours(chunk)
        before.append(last)
        word.append(words)
        kind.append(np.repeat(toxic[chunk.first:chunk.first + len(first) - 1], np.diff(first)))
    before, word, kind = (np.concatenate(x) for x in (before, word, kind))
    return pa.record_batch([pa.array(kind), pa.array(before.view(np.int64)),
                            pa.array(word.view(np.int64))], ["toxic", "before", "word"])


def _pair_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with one key in place of the two words."""
    before, word = (batch.column(c).to_numpy().view(np.uint64) for c in ("before", "word"))
    return pa.record_batch([pa.array(mix(before * BASE + word).view(np.int64)),
                            *batch.columns[2:]], ["term", *batch.schema.names[2:]])


class ClassModels:
    """Log ratios of the two classes' probabilities, for words and for pairs of words.

    ``ratio`` belongs to the term itself. ``more`` is what it adds to a text's sum: for a
    pair, the difference to its second word's own ratio, which the text has already.
    """

    def __init__(self, labelled: DataFrame):
        pairs = stored(per_batch(labelled.select("toxic", "text"), _pairs,
                                 "toxic int, before long, word long")
                       .groupBy("before", "word").agg(
            F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("o")), "word-pairs")
        # Words: how many different words come before them, in each class and in both.
        words = stored(pairs.groupBy("word").agg(
            F.count_if(F.col("t") > 0).alias("nt"), F.count_if(F.col("o") > 0).alias("no"),
            F.count("*").alias("n"), F.sum("t").alias("t"), F.sum("o").alias("o")), "words")
        total = words.agg(F.sum("nt"), F.sum("no"), F.sum("n"), F.count_if(F.col("nt") > 0),
                          F.count_if(F.col("no") > 0), F.sum("t"), F.sum("o")).first()
        nt, no, n, kinds_t, kinds_o, all_t, all_o = (max(1, x or 0) for x in total)
        own = lambda count, all_, kinds: (
            F.greatest(F.col(count) - DISCOUNT, F.lit(0)) + DISCOUNT * kinds * F.col("n") / n
            + WORD_PRIOR * all_ / n) / all_
        words = words.select("word", own("nt", nt, kinds_t).alias("pt"),
                             own("no", no, kinds_o).alias("po"),
                             (F.col("t") + F.col("o")).alias("times"))
        after = pairs.groupBy("before").agg(F.sum("t").alias("ct"), F.sum("o").alias("co"))
        # The fall-back of a pair is shared but for the second word's own share of the class.
        both = (F.col("pt") * nt + F.col("po") * no) / n
        back = PAIR_PRIOR / (F.col("ct") + F.col("co") + CONTEXT_PRIOR) / both
        rate = lambda count, context, all_, p: (
            F.greatest(F.col(count) - DISCOUNT, F.lit(0))
            / (F.col(context) + CONTEXT_PRIOR * all_ / (all_t + all_o)) + back * F.col(p))
        alone = F.log(F.col("pt") / F.col("po"))
        ratio = F.log(rate("t", "ct", all_t, "pt") / rate("o", "co", all_o, "po"))
        of_pairs = pairs.join(words.drop("times"), "word").join(after, "before").select(
            "before", "word", (ratio - alone).cast("float").alias("more"),
            ratio.cast("float").alias("ratio"), (F.col("t") + F.col("o")).alias("times"))
        of_words = words.select(F.col("word").alias("term"), alone.cast("float").alias("more"),
                                alone.cast("float").alias("ratio"), "times")
        terms = stored(of_words.unionByName(per_batch(
            of_pairs, _pair_terms, "term long, more float, ratio float, times long")), "terms")
        least = self._least(terms)
        held = terms.where(F.col("times") >= least).drop("times").toArrow()
        self.held = (held["term"].to_numpy().view(np.uint64),
                     held["more"].to_numpy(), held["ratio"].to_numpy())
        self.rest = terms.where(F.col("times") < least).drop("times") if least > 1 else None

    @staticmethod
    def _least(terms: DataFrame) -> int:
        """How often a term must occur so that at most ``MOST_HELD`` are as frequent."""
        least, held = 1, 0
        for times, n in sorted(terms.groupBy("times").count().collect(), reverse=True):
            held += n
            if held > MOST_HELD:
                least = times + 1
                break
        return least

    def features(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the compared likelihoods of ``text``: per word, in all, and at most."""
        held = self.held
        tables: list[HashTable] = []

        def found(chunk: Chunk) -> tuple[np.ndarray, ...]:
            """Terms of the chunk, words first, with their places in the held table or -1."""
            if not tables:
                tables.append(HashTable(held[0]))
            before, words, first = _neighbours(chunk)
            terms = np.concatenate([words, mix(before * BASE + words)])
            at, place = tables[0].find(terms)
            where = np.full(len(terms), -1)
            where[at] = place
            return terms, where, first

        def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for chunk in chunks(batch.column("text")):
                _, where, first = found(chunk)
                more, ratio = (np.where(where >= 0, np.append(x, 0)[where], 0.0).reshape(2, -1)
                               for x in held[1:])
                n = np.diff(first)
                # Sums and maxima of each text's stretch; empty ones have none.
                sums = np.diff(np.append(0, np.cumsum(more.sum(axis=0)))[first])
                top = np.append(ratio.max(axis=0), 0.0)
                rows.append(np.stack([n, sums, np.where(
                    n > 0, np.maximum.reduceat(top, first[:-1]), 0.0)]))
            values = np.concatenate(rows, axis=1)
            kept = batch.drop_columns(["text"])
            return pa.record_batch([*kept.columns, *map(pa.array, values)],
                                   [*kept.schema.names, "_n", "_sum", "_peak"])

        docs = docs.withColumn("_text", F.xxhash64("text"))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema
                           if f.name != "text")
        out = per_batch(docs, compare, schema + ", _n double, _sum double, _peak double")
        if self.rest is not None:
            seen = key_map(self.rest, "term")

            def missing(batch: pa.RecordBatch) -> pa.RecordBatch:
                text, term = [], []
                key = batch.column("_text").to_numpy()
                for chunk in chunks(batch.column("text")):
                    terms, where, first = found(chunk)
                    open_ = (where < 0) & in_map(seen, terms)
                    texts = np.repeat(key[chunk.first:chunk.first + len(first) - 1], np.diff(first))
                    text.append(np.tile(texts, 2)[open_])
                    term.append(terms[open_].view(np.int64))
                return pa.record_batch([pa.array(np.concatenate(text)),
                                        pa.array(np.concatenate(term))], ["_text", "term"])

            # Copies of a text share a key, so their terms are summed once for each copy.
            copies = docs.groupBy("_text").agg(F.count("*").alias("_copies"))
            added = per_batch(docs.select("_text", "text"), missing, "_text long, term long").join(
                self.rest, "term").groupBy("_text").agg(
                F.sum("more").alias("_more"), F.max("ratio").alias("_top")).join(
                copies, "_text").select("_text", "_top", (F.col("_more") / F.col("_copies"))
                                        .alias("_more"))
            out = out.join(added, "_text", "left").withColumn(
                "_sum", F.col("_sum") + F.coalesce("_more", F.lit(0.0))).withColumn(
                "_peak", F.greatest("_peak", "_top")).drop("_more", "_top")
        n = F.greatest("_n", F.lit(1.0))
        return out.withColumns(dict(zip(FEATURES, [
            F.col("_sum") / n, F.col("_sum") / F.sqrt(n), F.col("_peak")]))).drop(
            "_text", "_n", "_sum", "_peak")


def score(docs: DataFrame, labelled: DataFrame, cut: float = 0.3) -> DataFrame:
    """(doc_id, score, predicted) for each document, learnt from ``labelled`` (text, toxic)."""
    known = stored(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where(
        "text is not null and toxic in (0, 1)").withColumn("order", F.xxhash64("text")), "labelled")
    # A quarter of the texts at most fits the curve. The last of their first hashes bounds
    # them, so no text is sorted.
    part = F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(4))
    last = known.where(part == 0).select("order").distinct().orderBy("order").limit(
        MOST_TEXTS).agg(F.max("order")).first()[0]
    fits = F.coalesce((part == 0) & (F.col("order") <= F.lit(last)), F.lit(False))
    models = ClassModels(known.where(~fits))
    # One pass for both, so that the model is joined once.
    both = docs.select("doc_id", "text", F.lit(None).cast("int").alias("toxic")).unionByName(
        known.where(fits).select("text", "toxic"), allowMissingColumns=True)
    rated = stored(models.features(both), "likelihoods")
    unseen = rated.where("toxic is not null")
    if unseen.select("toxic").distinct().count() < 2:
        weights, base = np.zeros(len(FEATURES)), -10.0
    else:
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(unseen)
        fitted = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(rows)
        weights, base = fitted.coefficients.toArray(), fitted.intercept
    sum_ = F.lit(float(base))
    for name, weight in zip(FEATURES, weights):
        sum_ = sum_ + F.col(name) * float(weight)
    scored = rated.where("toxic is null").withColumn("score", 1 / (1 + F.exp(-sum_)))
    return scored.select("doc_id", "score", (F.col("score") >= cut).cast("int").alias("predicted"))
