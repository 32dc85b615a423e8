"""Personal data in texts: exact patterns, and boosted trees over looser candidates.

E-mail and IP addresses, card and phone numbers in their usual form are found by
pattern and check. Written otherwise they escape, and so do access keys. So generators
propose every word and every group of numbers that could be private; proposals may
overlap. What follows a name such as ``token =`` is private whatever it looks like.
Boosted trees rate the others by format and context. They learn from the corpus itself:
candidates that the patterns confirm, or that follow a name, are positive. Formats that
are plausible but unconfirmed, such as phone numbers without a plus sign, count neither
way. The cut-off is set on all candidates kept out of the training, at the lowest score from
which ``PRECISION`` of them are positive.

Positions count characters (code points); ends are exclusive. Null and empty texts hold
nothing. Everything runs as Spark expressions and MLlib. Every candidate counts: those with
the same features and label are one training row that weighs as much as they do.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.frames import KEY, let, stored, text_key

KINDS = ["email", "ip", "card", "phone", "other"]
PRECISION = 0.95
# The cut-off is a multiple of 1 / CUTS.
CUTS = 10_000

# A match starts where its first run of characters does or where the last match ended, and
# runs are possessive: the same matches as without, in linear time on any text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
NAMES = r"(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']? ?[:=] ?"
# Words with a digit or an at sign, groups of numbers, and any word after a name.
CANDIDATES = [r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+",
              r"[+(]?[0-9](?:[ ().-]{0,3}[0-9])++",
              rf"(?i)(?<={NAMES})[^ \t-\r:=][^ \t-\r]*+"]
NAMED = rf"(?i){NAMES}$"
# Phone numbers and the like, addresses, and long words of letters and digits.
PLAUSIBLE = (r"^[(]?[0-9](?:[ ().-]{0,3}[0-9]){8,18}$|[^@]@[^@]"
             r"|^(?=[^0-9]*[0-9])(?=[^a-zA-Z]*[a-zA-Z])[\"']?[0-9a-zA-Z_-]{16,}[\"']?[.,;]?$")
FEATURES = ["size", "digits", "letters", "capitals", "dots", "dashes", "spaces", "ats", "quotes",
            "changes", "hexadecimal", "after_sign"]


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, value) of each match, from the lengths of what lies between and of matches."""
    def placed(found: Column, between: Column) -> Column:
        state = F.aggregate(
            F.arrays_zip(found.alias("value"), F.slice(between, 1, F.size(found)).alias("gap")),
            F.struct(F.lit(0).alias("at"), F.expr(
                "cast(array() as array<struct<start: int, end: int, value: string>>)").alias("out")),
            lambda a, m: let(a["at"] + F.length(m["gap"]), lambda start: F.struct(
                (start + F.length(m["value"])).alias("at"),
                F.concat(a["out"], F.array(F.struct(
                    start.alias("start"), (start + F.length(m["value"])).alias("end"),
                    m["value"].alias("value")))).alias("out"))))
        return state["out"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: let(
        F.split(text, pattern, -1), lambda between: placed(found, between)))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """Whether 13 to 19 digits pass the check sum of card numbers."""
    def passes(digits: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            digit = F.substring(digits, -i, F.lit(1)).cast("int")
            twice = F.when(i % 2 == 0, digit * 2).otherwise(digit)
            return total + F.when(twice > 9, twice - 9).otherwise(twice)

        return F.when(F.length(digits).between(13, 19), F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0).otherwise(False)

    return let(_digits(value), passes)


BYTE = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"),
    "card": _luhn,
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def _features(value: Column, before: Column) -> list[Column]:
    count = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]+", "")).cast("double")
    values = [F.length(value).cast("double"), count("0-9"), count("\\p{L}"), count("\\p{Lu}"),
              count("."), count("-"), count(" "), count("@"), count("\"'"),
              F.size(F.split(value, "(?<=[0-9])(?=[^0-9])|(?<=[^0-9])(?=[0-9])")).cast("double"),
              value.rlike("^[\"']?[0-9a-fA-F]{16,}[\"']?[^0-9a-zA-Z]*$").cast("double"),
              before.rlike("[:=+#] ?$").cast("double")]
    return [v.alias(name) for v, name in zip(values, FEATURES)]


def _base(text: Column, k: int) -> Column:
    kind = KINDS[k]
    passing = F.filter(_matches(text, PATTERNS[kind]), lambda m: CHECKS[kind](m["value"]))
    return F.transform(passing, lambda m: F.struct(
        F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def _scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text key, base spans, candidates) of each document."""
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_base(text, k) for k in range(len(PATTERNS))])
    loose = F.concat(*[F.transform(_matches(text, p), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
        F.substring(text, F.greatest(m["start"] - 19, F.lit(1)), F.least(
            m["start"], F.lit(20))).alias("before"))) for p in CANDIDATES])
    some = text.rlike(f"[0-9@]|(?i){NAMES}")
    return docs.select("doc_id", *text_key(F.col("text")),
                       F.when(some, base).alias("base"), F.when(some, loose).alias("loose"))


def _accepted(scanned: DataFrame) -> DataFrame:
    """(text key, added spans) of the candidates outside base spans that are named or that the
    trees accept."""
    loose = scanned.where(F.size("loose") > 0).select(*KEY, "base", F.explode("loose").alias("c"))
    rated = loose.select(
        *KEY, "c.start", "c.end", *_features(F.col("c.value"), F.col("c.before")),
        F.exists("base", lambda b: (b["start"] < F.col("c.end")) & (b["end"] > F.col("c.start")))
        .alias("known"), F.col("c.before").rlike(NAMED).alias("named"),
        F.col("c.value").rlike(PLAUSIBLE).alias("plausible"))
    rated = stored(rated.withColumn("label", (F.col("known") | F.col("named")).cast("double")),
                   "candidates")
    held_out = F.pmod(F.xxhash64(F.lit("part"), *KEY), F.lit(4)) == 0
    labelled = stored(rated.where("label = 1 or not plausible").groupBy(
        held_out.alias("held_out"), "label", *FEATURES).agg(
        F.count("*").cast("double").alias("weight")), "labelled-candidates")
    fit = labelled.where("not held_out")

    def spans(accepted: DataFrame) -> DataFrame:
        return accepted.where("not known").groupBy(*KEY).agg(F.collect_set(F.struct(
            F.lit(len(KINDS) - 1).alias("kind"), "start", "end")).alias("added"))

    if fit.select("label").distinct().count() < 2:
        return spans(rated.where("named"))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(labelCol="label", weightCol="weight", maxIter=20, maxDepth=4, seed=7).fit(
        rows.transform(fit))

    def scores(df: DataFrame) -> DataFrame:
        return model.transform(rows.transform(df)).withColumn(
            "score", vector_to_array("probability")[1])

    # The lowest cut at which the candidates above it are precise.
    steps = scores(labelled.where("held_out")).groupBy(
        (F.floor(F.col("score") * CUTS) / CUTS).alias("score")).agg(
        F.sum("weight").alias("all"), F.sum(F.col("weight") * F.col("label")).alias("positive"))
    above = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    cut = steps.select("score", (F.sum("positive").over(above) / F.sum("all").over(above)).alias(
        "precision")).where(F.col("precision") >= PRECISION).agg(F.min("score")).first()[0]
    if cut is None:
        return spans(rated.where("named"))
    return spans(scores(rated).where((F.col("score") >= cut) | F.col("named")))


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, added) of each document: spans (kind, start, end), kinds by place in KINDS."""
    scanned = stored(_scan(docs), "personal-data")
    none = F.expr("cast(array() as array<struct<kind: int, start: int, end: int>>)")
    found = scanned.join(_accepted(scanned), KEY, "left")
    return found.select("doc_id", F.coalesce("base", none).alias("base"),
                        F.sort_array(F.coalesce("added", none)).alias("added"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; ``spans`` must not overlap."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(spans, lambda a, b: a["start"] - b["start"])
    state = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
                        lambda a, s: F.struct(s["end"].alias("at"), F.concat(
                            a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]),
                            F.lit("["), F.get(names, s["kind"]), F.lit("]")).alias("out")))
    return let(state, lambda a: F.concat(a["out"], F.substring(
        text, a["at"] + 1, F.length(text))))
