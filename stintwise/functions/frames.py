"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fewest and most rows in a partition of boosted trees' training rows, where cores allow.
BOOSTING_ROWS = (50_000, 2_000_000)


def boosting_rows(df: DataFrame, fits: int = 1) -> DataFrame:
    """Training rows in even partitions for ``fits`` boosted models fitted at the same time.

    Every level of every tree is a job over all partitions. So there are as many as each
    model has cores, not more with more input, and few rows stay together.
    """
    few, many = BOOSTING_ROWS
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min(rows // few, cores // fits), rows // many, 1))

# Shuffle partitions for each partition in which the input is read.
PARTS_A_SPLIT = 8


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash a large table by ``keys`` into partitions whose number grows with the table.

    A task that drops repeated rows or orders them holds its partition in memory. With the
    session's fixed number of shuffle partitions, that would grow with the table.
    """
    return df.repartition(spread_parts(df), *keys)


def spread_parts(df: DataFrame) -> int:
    return PARTS_A_SPLIT * max(df.rdd.getNumPartitions(), 1)


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    The right side is a global aggregate, so it has exactly one row; it is
    broadcast, and the join runs inside each task of ``df`` without a shuffle.
    """
    return df.withColumn("_one", F.lit(0)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(0))), "_one").drop("_one")


def numbered(df: DataFrame, by: Sequence[str], part: Column, order: Sequence[str]) -> DataFrame:
    """Rows with their ``number`` from 1 within the group, and the group's ``total``.

    ``part`` is what rows are ordered by first. Each part is numbered on its own, and the
    sizes of the parts before it are added, so that no task orders a whole group.
    """
    rows = df.withColumn("_part", part)
    before = Window.partitionBy(*by, F.lit(0)).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by, F.lit(0))
    sizes = rows.groupBy(*by, "_part").agg(F.count("*").alias("_size")).select(
        *by, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(whole).alias("total")).withColumnsRenamed({k: f"_of_{k}" for k in by})
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in by]
    place = F.row_number().over(Window.partitionBy(*by, "_part").orderBy(*order))
    return (rows.withColumn("_place", place)
            .join(sizes.withColumnRenamed("_part", "_of"),
                  reduce(lambda a, b: a & b, same, F.col("_part").eqNullSafe(F.col("_of"))))
            .withColumn("number", F.col("_before") + F.col("_place"))
            .drop("_part", "_of", "_place", "_before", *(f"_of_{k}" for k in by)))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clamp to ``[lo, hi]``; null stays null."""
    return F.when(col.isNotNull(), F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def safe_std(col: Column) -> Column:
    """A standard deviation that is 1 where it is null or 0, for z-scores."""
    return F.when(col.isNull() | (col == 0), F.lit(1.0)).otherwise(col)
