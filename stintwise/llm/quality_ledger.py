"""Quality rules as a ledger: measure once, store failure bits, apply policies later.

``measure`` reads each text once and adds its measurements and ``failures``, a
number in which bit *i* is set when rule *i* fails. A policy is a named set of
rules; applying it is one bitwise AND with the stored bits, so policies can change
without reading the texts again, and ``ablations`` tells from counts of bit
patterns what each rule costs on its own.

Null and empty texts have no words and fail ``short`` only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.llm.frames import let, words
from stintwise.llm.line_runs import lines

SYMBOLS = "#*$%&|<>"

# Rules in bit order: a rule fails where its condition on the measurements holds.
RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "n_words >= 1 and 10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 3 and 100 * n_dup_lines > 50 * n_lines",
    "word_length": "n_words >= 1 and (word_chars < 2 * n_words or word_chars > 15 * n_words)",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "exclamations": "n_words >= 1 and 5 * n_exclamations > n_words",
}

# Versions stay as published: a changed rule set gets a new name.
POLICIES = {
    "base": ("short", "repetitive"),
    "v1": ("short", "repetitive", "symbols", "repeated_lines", "word_length", "shouting",
           "exclamations"),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capitals", "n_exclamations"]


def policy_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _repeat_words(ws: Column) -> Column:
    """Words that lie in a run of three words found twice or more in the text.

    Each run becomes one number, its hash with the position in the lowest bits that
    a text of this length needs. Sorted, equal runs are neighbours; the positions of
    those are sorted again, and each adds the words that the next doesn't cover.
    """
    def found(bits: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(ws) - 3), lambda i: F.call_function(
            "shiftleft", F.call_function("shiftright", F.xxhash64(
                F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)), bits), bits).bitwiseOR(i))
        # Two numbers of the same run differ in the position bits alone.
        same = lambda x, y: F.coalesce(
            F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0, F.lit(False))
        repeated = let(F.sort_array(runs), lambda xs: F.filter(
            xs, lambda x, i: same(x, F.get(xs, i - 1)) | same(x, F.get(xs, i + 1))))
        return F.transform(repeated, lambda x: x.bitwiseAND(
            F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1))

    covered = let(F.sort_array(let(F.ceil(F.log2(F.size(ws))).cast("int"), found)),
                  lambda at: F.aggregate(F.transform(at, lambda x, i: F.least(
                      F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                      F.lit(0).cast("long"), lambda a, x: a + x))
    return F.when(F.size(ws) < 4, F.lit(0)).otherwise(covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failures``; columns of these names are replaced."""
    value = F.coalesce(F.col(text), F.lit(""))
    worded = F.filter(lines(value), lambda line: line.rlike("[^ \\t-\\r]"))
    # The few characters that are counted one by one, taken out in one pass.
    marks = F.regexp_replace(value, "[^" + SYMBOLS + "!\\p{Lu}]+", "")
    without = lambda marks, characters: F.length(F.translate(marks, characters, ""))
    measured = F.struct(
        let(words(value), lambda ws: F.struct(
            F.size(ws).alias("n_words"), _repeat_words(ws).alias("n_repeat_words"),
            F.aggregate(ws, F.lit(0).cast("long"), lambda a, w: a + F.length(w))
            .alias("word_chars"))).alias("w"),
        let(marks, lambda m: F.struct(
            (F.length(m) - without(m, SYMBOLS)).alias("n_symbols"),
            (F.length(m) - without(m, "!")).alias("n_exclamations"),
            without(m, SYMBOLS + "!").alias("n_capitals"))).alias("m"),
        F.struct(let(worded, lambda ls: F.size(ls) - F.size(F.array_distinct(ls)))
                 .alias("n_dup_lines"), F.size(lines(value)).alias("n_lines")).alias("l"))
    ledger = docs.drop(*MEASURES, "failures").select("*", measured.alias("_m"))
    ledger = ledger.select("*", "_m.w.*", "_m.m.*", "_m.l.*").drop("_m").withColumns(
        {name: F.col(name).cast("long") for name in MEASURES})
    bits = " + ".join(f"if({rule}, {1 << i}L, 0L)" for i, rule in enumerate(RULES.values()))
    return ledger.withColumn("failures", F.expr(bits))


def passes(policy: str) -> Column:
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that fail nothing else.

    Documents are first counted by bit pattern, at most two to the number of rules.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule))
                               .cast("long").alias("bit")) for rule in POLICIES[policy]])
    return (patterns.select("bits", "count", F.explode(rules).alias("r"))
            .where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum("count").alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
                 .alias("failed_alone")))
