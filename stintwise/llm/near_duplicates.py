"""Near-duplicate documents by bottom-k sketches of word shingles.

1. One hash function orders the shingles of a text; the least of them are its
   sketch. Texts with the same shingles form one class and are compared once.
2. Inverted lists of retained values (three neighbouring ones together, so that a
   phrase that many texts share brings no list of its own) show which classes overlap.
3. Shingles that no other listed text has bound the similarity a text can reach with
   any partner, so texts and pairs that can't be similar are left out early.
4. The least values of the union of two sketches estimate the similarity; pairs far
   below the threshold go no further.
5. The others are confirmed on their whole shingle sets.

A list isn't expanded into pairs. Its members with the most room are compared with the
others. Members that stay apart meet the texts that share a rare shingle with them. Those
that could still have other partners serve next, four times as many in each round, until
each has met the whole list or joined its main component.

Texts without words, null ones included, have no shingles and no links. Repeated
rows are duplicates of each other. A class is known by a 64-bit hash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.llm.frames import KEY, let, per_batch, stored, text_key
from stintwise.llm.graph import components
from stintwise.llm.texthash import BASE, chunks, mix, shingles, word_hashes

SKETCH = 64
LISTED = 32
# Shingles of at most so many texts lead from one to the others.
RARE = 8
# Lists kept with each member, by which a pair is made in one of its common lists only.
FIRST = 8


def _arrow_lists(lists: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, lists)])
    values = np.concatenate([np.zeros(0, np.int64), *lists]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _sets(texts: pa.Array, width: int):
    for chunk in chunks(texts):
        words, first = word_hashes(chunk)
        for a, b in zip(first[:-1], first[1:]):
            # One bit less, so that Spark's signed numbers keep the order.
            yield np.unique(shingles(words[a:b], width) >> np.uint64(1))


def _list_keys(values: np.ndarray) -> np.ndarray:
    least = values[:LISTED]
    if len(least) < 3:
        return least[:0].view(np.int64)
    return mix((least[:-2] * BASE + least[1:-1]) * BASE + least[2:]).view(np.int64)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, text key, n_shingles, class, lists) for each document."""
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(_sets(batch.column("text"), width))
        same = np.array([mix(x).sum(dtype=np.uint64) + np.uint64(len(x)) for x in sets],
                        dtype=np.uint64).view(np.int64)
        size = np.array([len(x) for x in sets], dtype=np.int64)
        kept = batch.drop_columns(["text"])
        return pa.record_batch(
            [*kept.columns, pa.array(size), pa.array(same, mask=size == 0),
             _arrow_lists([_list_keys(x) for x in sets])],
            [*kept.schema.names, "n_shingles", "class", "lists"])

    light = docs.select("doc_id", *text_key(F.col("text")), "text")
    kind = light.schema["doc_id"].dataType.simpleString()
    return per_batch(light, sketch, f"doc_id {kind}, _t1 long, _t2 long, n_shingles long, "
                                    "class long, lists array<long>")


def _shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def full(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("class"),
                                _arrow_lists([x.view(np.int64) for x in
                                              _sets(batch.column("text"), width)])],
                               ["class", "shingles"])

    return per_batch(texts.select("class", "text"), full, "class long, shingles array<long>")


def _similar(shared: Column, size: Column, percent: float) -> Column:
    return 100 * shared >= percent * size


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of classes (a, b) whose shingle sets are similar."""
    share = percent / 100
    lowest = 100 * (share - 4 * math.sqrt(share * (1 - share) / SKETCH))

    def sides(pairs: DataFrame, column: str) -> DataFrame:
        return (pairs.join(sets.select(F.col("class").alias("a"), F.col(column).alias("x")), "a")
                .join(sets.select(F.col("class").alias("b"), F.col(column).alias("y")), "b"))

    union = F.slice(F.sort_array(F.array_union("x", "y")), 1, SKETCH)
    estimated = let(union, lambda u: _similar(
        F.size(F.array_intersect(u, F.array_intersect("x", "y"))), F.size(u), lowest))
    likely = sides(pairs, "sketch").where(estimated).select("a", "b")
    exact = let(F.size(F.array_intersect("x", "y")), lambda n: _similar(
        n, F.size("x") + F.size("y") - n, percent))
    return sides(likely, "shingles").where(exact).select("a", "b")


def _bounds(sets: DataFrame, percent: int) -> DataFrame:
    """(class, size, reach) of the classes that can have a similar one.

    At most the shingles that other classes have, too, are common to a pair. That leaves
    room for a partner of up to ``reach`` shingles.
    """
    own = (sets.select("class", F.explode("shingles").alias("shingle"))
           .groupBy("shingle").agg(F.min("class").alias("class"), F.max("class").alias("last"))
           .where("class = last").groupBy("class").agg(F.count("*").alias("own")))
    size = F.size("shingles").cast("long")
    shared = F.col("size") - F.coalesce("own", F.lit(0))
    return (sets.select("class", size.alias("size")).join(own, "class", "left")
            .where(_similar(shared, F.col("size"), percent))
            .select("class", "size", F.floor(shared * (100 + percent) / percent - F.col("size"))
                    .alias("reach")))


def _rare_partners(apart: DataFrame, sets: DataFrame, percent: int
                   ) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of classes that share a rare shingle with one of ``apart``, and (class, near).

    Without its rare shingles a class has room for a partner of up to ``near`` shingles only,
    so any longer partner is among the pairs.
    """
    held = sets.select("class", F.explode("shingles").alias("shingle"))
    rare = held.groupBy("shingle").agg(F.count("*").alias("times")).where(F.col("times") <= RARE)
    mine = stored(held.join(apart, "class", "left_semi").join(rare, "shingle", "left"),
                  "apart-shingles")
    pairs = (mine.where("times > 1").select("shingle", F.col("class").alias("x"))
             .join(held, "shingle").where("x <> class")
             .select(F.least("x", "class").alias("a"), F.greatest("x", "class").alias("b"))
             .distinct())
    common = F.count("*") - F.count("times")
    near = mine.groupBy("class").agg(
        F.floor(common * (100 + percent) / percent - F.count("*")).alias("near"))
    return pairs, near


def _placed(members: DataFrame, found: DataFrame | None) -> DataFrame:
    """A row for each list of each class, with the component of the class."""
    if found is None:
        at = members.withColumn("component", F.col("class"))
    else:
        at = members.join(found.withColumnRenamed("node", "class"), "class", "left").withColumn(
            "component", F.coalesce("component", "class"))
    return at.select("*", F.inline("lists")).drop("lists")


def _links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """(class, component) of the classes with links; None if there are none.

    ``lists`` holds (list, class) for lists of two classes or more.
    """
    lists = stored(lists.join(_bounds(sets, percent), "class"), "bounded-lists")
    length = lists.groupBy("list").agg(F.count("*").alias("count"), F.min("size").alias("shortest"),
                                       F.max("reach").alias("farthest")).where("count > 1")
    # One row for each class, so that finding components doesn't repeat it for each of its lists.
    members = stored(lists.join(length, "list").groupBy("class", "size", "reach").agg(
        F.collect_list(F.struct("list", "shortest", "farthest")).alias("lists")).withColumn(
        "first", F.slice(F.sort_array("lists.list"), 1, FIRST)), "list-members")
    # The text that a group was copied from has no shingles of its own and reaches farthest.
    rank = Window.partitionBy("list").orderBy(F.desc("reach"), "class")
    best = _placed(members, None).withColumn("rank", F.row_number().over(rank)).where("rank = 1")
    centres = main = stored(best.select("list", "class"), "centres")
    served, met, links, found, width = centres, None, None, None, 1

    def link(pairs: DataFrame) -> None:
        nonlocal links, found
        new = stored(_confirmed(stored(pairs, "pairs"), sets, percent), "links")
        if not new.isEmpty():
            links = new if links is None else links.union(new)
            found = stored(components(links), "components")

    def apart() -> DataFrame:
        """Who is outside the main component of a list and may still have a partner there."""
        at = _placed(members, found)
        home = at.join(main, ["list", "class"]).select("list", F.col("component").alias("home"))
        return at.join(home, "list").where(
            "component <> home and reach >= shortest and size <= farthest").join(
            served, ["list", "class"], "left_anti")

    while not centres.isEmpty():
        at = stored(_placed(members, found), "placed-members")
        serves = centres.groupBy("class").agg(F.collect_set("list").alias("serves"))
        centre = at.join(centres, ["list", "class"]).join(serves, "class").select(
            "list", F.col("class").alias("a"), F.col("component").alias("from"),
            F.col("size").alias("a_size"), F.col("reach").alias("a_reach"), "serves")
        # The pair comes from the least of these lists, or has met there before.
        earlier = F.exists(F.array_intersect("first", "serves"), lambda x: x < F.col("list"))
        # Who served before has met these centres already.
        others = at if met is None else at.join(met, ["list", "class"], "left_anti")
        link(centre.join(others, "list")
             .where("component <> `from` and size <= a_reach and a_size <= reach")
             .where(~earlier)
             .select(F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b"))
             .distinct())
        if met is None:
            # Copies that differ from the centre share rare shingles with their own partners.
            away = stored(apart().select("class").distinct(), "apart")
            pairs, near = _rare_partners(away, sets, percent)
            link(pairs)
            members = stored(members.join(near, "class", "left").withColumn(
                "reach", F.coalesce("near", "reach")).drop("near"), "list-members")
        width *= 4
        centres = stored(apart().withColumn("rank", F.row_number().over(rank))
                         .where(F.col("rank") <= width).select("list", "class"), "centres")
        met, served = served, served.union(centres)
    return found


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row for each document: doc_id, n_shingles, component_id (the least
    doc_id reachable over links), kept (whether that is its own) and the text's key.
    """
    sketched = stored(_sketches(docs, width), "sketches")
    classes = sketched.where("class is not null")
    held = classes.select("class", F.explode("lists").alias("list")).distinct()
    several = held.groupBy("list").agg(F.min("class").alias("x"), F.max("class").alias("y")).where(
        "x <> y").select("list")
    lists = stored(held.join(several, "list"), "lists")
    texts = classes.join(lists.select("class").distinct(), "class", "left_semi").groupBy(
        "class").agg(F.min(F.struct(*KEY)).alias("k")).select("class", "k.*")
    found = None
    if not lists.isEmpty():
        keyed = docs.select(*text_key(F.col("text")), "text").join(texts, KEY)
        sets = _shingle_sets(keyed, width).dropDuplicates(["class"])
        sets = stored(sets.withColumn("sketch", F.slice("shingles", 1, SKETCH)), "shingle-sets")
        found = _links(lists, sets, percent)
    grouped = sketched.withColumn("component", F.col("class"))
    if found is not None:
        grouped = sketched.join(found.select(F.col("node").alias("class"), "component"), "class",
                                "left").withColumn("component", F.coalesce("component", "class"))
    least = grouped.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("least"))
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("least"))
    return (grouped.join(least, "component", "left")
            .select("doc_id", "n_shingles", component_id.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component_id).alias("kept"), *KEY))


def unique_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group; documents without words all stay."""
    kept = near_duplicates(docs, width, percent).where("kept").select(
        F.col("doc_id").alias("_id"), *KEY).distinct()
    keyed = docs.select("*", *text_key(F.col("text"))).dropDuplicates(["doc_id", *KEY]).alias("d")
    same = [F.col(f"d.{k}") == F.col(f"k.{k}") for k in KEY]
    return keyed.join(kept.alias("k"), [*same, F.col("d.doc_id").eqNullSafe(F.col("_id"))],
                      "left_semi").drop(*KEY)
