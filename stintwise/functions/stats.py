"""Exact quantiles that scale with the data.

Spark's exact ``percentile`` buffers every value of a group inside one task,
which does not survive a group holding a large share of a big table. The
operator here is exact with bounded memory: an approximate sketch
(``percentile_approx`` with rank error ``1/accuracy``) brackets each wanted
rank, and rows below the bracket are only counted. The bracket holds about
``6 * n / accuracy`` values per group (the whole group when it has at most
``10 * accuracy`` values). Its distinct values are cut into ``RANGES`` ranges of
about equal size, the ranges are counted, and only those around the wanted rank
are put in order. So no task ranks more than about ``12 / RANGES / accuracy`` of
a large group.

The result is interpolated linearly between the two values around rank
``(n - 1) * p``, as Spark's ``percentile`` and pandas' ``quantile`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
SMALL_GROUP_FACTOR = 10
RANGES = 64


def _interpolate(n: Column, lo_val: Column, hi_val: Column, p: float) -> Column:
    pos = (n - 1) * F.lit(p)
    lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
    mixed = (hi_pos - pos) * lo_val + (pos - lo_pos) * hi_val
    return F.when(n > 0, F.when(lo_pos == hi_pos, lo_val).otherwise(mixed))


def _around_rank(counted: DataFrame, keys: list[str], pos: Column, few_groups: bool) -> DataFrame:
    """The values next to rank ``pos`` (from 0) with ``_cum``, the rows up to each of them.

    ``counted`` has one row for each key and value ``_v`` with its ``count``; a null value
    stands for the rows below all others.
    """
    small = F.broadcast if few_groups else (lambda df: df)
    cuts = counted.groupBy(*keys).agg(F.percentile_approx(
        "_v", F.array(*[F.lit(i / RANGES) for i in range(1, RANGES)]), 10 * RANGES).alias("_cuts"))
    # Values below the bracket fall into range -1.
    place = F.when(F.col("_v").isNull(), -1).otherwise(
        F.size(F.filter("_cuts", lambda cut: cut < F.col("_v"))))
    placed = counted.join(small(cuts), keys).withColumn("_range", place).drop("_cuts")
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    sizes = placed.groupBy(*keys, "n", "_range").agg(F.sum("count").alias("_size")).withColumn(
        "_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    near = sizes.where((F.col("_before") <= F.ceil(pos))
                       & (F.col("_before") + F.col("_size") > F.floor(pos))).select(
        *keys, "_range", "_before")
    order = Window.partitionBy(*keys, "_range").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.join(small(near), [*keys, "_range"]).withColumn(
        "_cum", F.col("_before") + F.sum("count").over(order))


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float],
                      by: Sequence[str] = (), names: Sequence[str] | None = None,
                      accuracy: int = DEFAULT_ACCURACY, few_groups: bool = True,
                      carry: Sequence[str] = (), extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Exact linear-interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group (one row overall when ``by`` is empty) with the
    count ``n`` of non-null values and one column per probability, named by
    ``names`` (default ``q0, q1, ...``). Groups without non-null values get
    nulls. Nulls and NaN are ignored.

    ``few_groups`` states that the groups come from a small dimension (whole
    table, circuits, columns): the per-group bracket bounds are then
    broadcast, so rows are tagged inside their own tasks and a group holding
    a large share of the rows never lands in one join partition. Pass False
    for groups that grow with the data; the bounds are then joined by key.

    ``extra_aggs`` are further aggregates (over all rows of a group, nulls
    included) computed in the same pass as the bracket bounds and returned
    beside the quantiles; ``carry`` names input columns they need.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = list(by) or ["_all"]
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    rows = df.select(*(by or []), *carry, x.alias("_x"))
    if not by:
        rows = rows.withColumn("_all", F.lit(0))

    margin = 3.0 / accuracy
    lows = [max(0.0, p - margin) for p in probs]
    highs = [min(1.0, p + margin) for p in probs]
    bounds = (rows.groupBy(*by) if by else rows.groupBy()).agg(
        F.count("_x").alias("n"),
        F.min("_x").alias("_min"), F.max("_x").alias("_max"),
        F.percentile_approx("_x", F.array(*[F.lit(v) for v in lows + highs]), accuracy)
        .alias("_b"), *extra_aggs)
    if not by:
        bounds = bounds.withColumn("_all", F.lit(0))
    rows = rows.where(F.col("_x").isNotNull())

    k = len(probs)
    # Up to SMALL_GROUP values the whole range is the bracket; above it the
    # margin of 3/accuracy is at least 30 ranks, far wider than the sketch
    # error (n/accuracy ranks) plus the one-rank step between definitions.
    small = F.col("n") <= SMALL_GROUP_FACTOR * accuracy
    brackets = F.array(*[F.struct(
        F.lit(i).alias("i"),
        F.when(small | (F.lit(lows[i]) <= 0), F.col("_min")).otherwise(F.col("_b")[i]).alias("a"),
        F.when(small | (F.lit(highs[i]) >= 1), F.col("_max")).otherwise(F.col("_b")[k + i])
        .alias("b")) for i in range(k)])
    bracket_bounds = bounds.select(*keys, "n", brackets.alias("_br"))
    if few_groups or not by:
        bracket_bounds = F.broadcast(bracket_bounds)
    # Every row is tagged once per wanted quantile: below its bracket (value
    # null, only counted), inside it (value kept) or above it (dropped). The
    # count by (group, quantile, value) collapses map-side, so the shuffle
    # carries one "below" row per task and the bracket values only.
    tagged = (rows.join(bracket_bounds, keys)
              .select(*keys, "n", "_x", F.explode("_br").alias("_t"))
              .where(F.col("_x") <= F.col("_t.b"))
              .select(*keys, "n", F.col("_t.i").alias("_i"),
                      F.when(F.col("_x") >= F.col("_t.a"), F.col("_x")).alias("_v")))
    counted = tagged.groupBy(*keys, "n", "_i", "_v").count()
    pos = (F.col("n") - 1) * F.element_at(F.array(*[F.lit(float(p)) for p in probs]),
                                          F.col("_i") + 1)
    ranked = _around_rank(counted, [*keys, "_i"], pos, few_groups or not by)
    picked = ranked.groupBy(*keys).agg(*[
        F.min(F.when((F.col("_i") == i) & (F.col("_cum") > F.floor(pos)), F.col("_v")))
        .alias(f"_lo{i}") for i in range(k)], *[
        F.min(F.when((F.col("_i") == i) & (F.col("_cum") > F.ceil(pos)), F.col("_v")))
        .alias(f"_hi{i}") for i in range(k)])
    extra_names = [c for c in bounds.columns if c not in set(keys) | {"n", "_min", "_max", "_b"}]
    result = bounds.select(*keys, "n", *extra_names).join(picked, keys, "left").select(
        *keys, "n", *extra_names, *[_interpolate(F.col("n"), F.col(f"_lo{i}"), F.col(f"_hi{i}"), p)
                      .alias(names[i]) for i, p in enumerate(probs)])
    if not by:
        result = result.drop("_all")
    return result
