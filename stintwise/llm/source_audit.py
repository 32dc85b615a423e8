"""How the words of each source differ from those of all texts in its language.

White space never stands inside a term, so a text's terms are those of its chunks between
white space. Each distinct chunk of the corpus is cut into terms once; the documents count
their chunks and take the terms over. Counts become whole parts in a thousand million, and
all sums are whole numbers, so that a repeated run gives the same report.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.chunk_table import apply_once, gathered, in_blocks, n_shares
from stintwise.llm.frames import stored

TERM = re.compile("[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+")
_CHUNK = re.compile("[^\\x20\\x09-\\x0D]+")
_LOWER = {i: i + 32 for i in range(65, 91)}
PARTS = 10**9
MATRIX_CELLS = 1 << 21


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, docs, count): documents of the group with the term, occurrences.

    Rows of a pair of ``lang`` and ``source`` may repeat a term; their numbers add up.
    """
    def cut(chunks: list[str]) -> list[str]:
        # A chunk without terms gets a lone tab, as values aren't empty.
        return ["\t".join(TERM.findall(c.translate(_LOWER))) or "\t" for c in chunks]

    def counted(block: pa.Table, chunks: list[np.ndarray], values: list[str]) -> pa.Table:
        lists = [v.split("\t") if v != "\t" else [] for v in values]
        sizes = np.array([len(x) for x in lists], np.int64)
        number = defaultdict(count().__next__)
        terms = np.fromiter((number[t] for x in lists for t in x), np.int64)
        # Chunks of each document once, with their number of occurrences, then their terms.
        own = [np.unique(numbers, return_counts=True) for numbers in chunks]
        numbers, times = (np.concatenate(x) for x in zip(*own))
        doc = np.repeat(np.arange(len(own)), [len(x) for x, _ in own])
        term = terms[gathered(np.cumsum(sizes) - sizes, sizes, numbers)]
        doc, times = (np.repeat(x, sizes[numbers]) for x in (doc, times))
        # Most blocks hold one group; small ones may share a block.
        groups = list(zip(block["lang"].to_pylist(), block["source"].to_pylist()))
        names = sorted(set(groups))
        group = np.array([names.index(g) for g in groups])
        n = max(len(number), 1)
        once = np.unique(doc * n + term)
        in_docs = np.bincount(group[once // n] * n + once % n, minlength=n * len(names))
        total = np.bincount(group[doc] * n + term, times, n * len(names)).astype(np.int64)
        some = np.flatnonzero(in_docs)
        return pa.table({
            **{k: pa.array([names[i][j] for i in some // n], pa.string())
               for j, k in enumerate(("lang", "source"))},
            "term": pa.array(np.array([*number], object)[some % n], pa.string()),
            "docs": in_docs[some], "count": total[some]})

    return apply_once(in_blocks(docs, ["lang", "source"]), n_shares(docs), _CHUNK.findall, cut,
                      counted, "lang string, source string, term string, docs long, count long")


def parts(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(PARTS * count / total) by long division, exact while total < 9e15."""
    whole = np.zeros(np.broadcast(count, total).shape, np.int64)
    rest = count
    for _ in range(3):
        step, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + step
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // (p + q)


def _compared(top: int):
    """The function that compares the groups of a language over a share of its terms."""
    def compare(totals: pa.Table, counts: pa.Table) -> pa.Table:
        totals = totals.sort_by("source")
        sources = totals["source"].to_pylist()
        v = totals["v"][0].as_py()
        terms = np.array(sorted(set(counts["term"].to_pylist())), object)
        column = {t: i for i, t in enumerate(terms)}
        row = {s: i for i, s in enumerate(sources)}
        n = np.zeros((len(sources), len(terms)), np.int64)
        np.add.at(n, ([row[s] for s in counts["source"].to_pylist()],
                      [column[t] for t in counts["term"].to_pylist()]), counts["count"].to_numpy())
        size = totals["n"].to_numpy()
        found = []
        if len(terms):
            p = parts(n + 2, (size + 2 * v)[:, None])
            q = parts(n.sum(axis=0) + 2, np.array([size.sum() + 2 * v]))
        for i, source in enumerate(sources):
            if not len(terms):
                found += [(source, "pair", other, 0) for other in sources if other != source]
                continue
            sums = distance(p[i], p).sum(axis=1)
            found += [(source, "pair", other, int(f)) for other, f in zip(sources, sums)
                      if other != source]
            high = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = distance(p[i][high], q[high])
            first = np.lexsort((high, -value))[:top]  # terms are in order
            found += [(source, "term", terms[high[j]], int(value[j])) for j in first]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table({
            "lang": pa.repeat(totals["lang"][0], len(found)),
            **{name: pa.array(values, kind) for name, values, kind in zip(
                ["source", "part", "item", "value"], columns,
                [pa.string(), pa.string(), pa.string(), pa.int64()])}})
    return compare


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs in its language.

    A language keeps the terms that at least ``min_docs`` of its documents hold. A term's
    share in a source is smoothed with two more occurrences of each kept term. Rows of
    part ``pair`` give the distance to each other source of the language, rows of part
    ``term`` the ``top`` terms that the source holds more often than the language does.

    Nulls in ``text``, ``lang`` and ``source`` count as empty strings; empty texts and
    languages without kept terms have distances of 0; repeated rows count each time; ties
    rank by item. No documents give no rows.
    """
    docs = docs.select("doc_id", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
                                   for c in ("text", "lang", "source")))
    counts = term_counts(docs).groupBy("lang", "source", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    same = Window.partitionBy("lang", "term")
    kept = stored(
        counts.withColumn("all_docs", F.sum("docs").over(same))
        .withColumn("first", F.row_number().over(same.orderBy("source")) == 1)
        .where(F.col("all_docs") >= min_docs).select("lang", "source", "term", "count", "first"),
        "kept-terms")
    size = (docs.select("lang", "source").distinct()
            .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("n"),
                                                     F.count_if("first").alias("v")),
                  ["lang", "source"], "left").na.fill(0))
    groups = stored(size.withColumn("v", F.sum("v").over(Window.partitionBy("lang"))), "groups")
    # Shares of the terms, so many that a matrix of sources and terms stays small.
    cells = groups.groupBy("lang").agg((F.count("*") * F.first("v")).alias("cells"))
    shares = (cells.agg(F.max("cells")).first()[0] or 0) // MATRIX_CELLS + 1
    every = groups.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dealt = kept.withColumn("share", F.pmod(F.xxhash64("term"), F.lit(shares)).cast("int"))
    found = every.groupBy("lang", "share").cogroup(dealt.groupBy("lang", "share")).applyInArrow(
        _compared(top), "lang string, source string, part string, item string, value long")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"))
    return (found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top)))
