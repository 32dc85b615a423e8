"""Column expressions and helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.session import ensure_checkpoint_dir

GAPS = "[ \\t-\\r]+"
# Whether Spark removes shuffled files as soon as the query that made them has ended.
REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Bits of a map that tells most keys which a table doesn't hold.
MAP_BITS = 27


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared working folder and read it back.

    Later steps start from the written table, so a lost executor costs no more
    than the tasks it ran, and nothing is computed twice. What was shuffled for the
    table is removed once it is written.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLED)
    spark.conf.set(REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAPS), lambda w: w != "")


def text_key(text: Column) -> list[Column]:
    """Two columns that identify a text by a 128-bit hash."""
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("_t1"), F.xxhash64(F.lit(7), text).alias("_t2")]


KEY = ["_t1", "_t2"]


def running_sum(df: DataFrame, groups: list[str], order: list[str], value: str, name: str,
                buckets: int) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the group, as column ``name``.

    Rows fall into ``buckets`` ranges of ``order[0]``, a number evenly spread in
    [0, 1). Each range is summed on its own, and a small table of range totals
    supplies what came before, so that a group of any size is spread over many tasks.
    """
    df = df.withColumn("_bucket", F.floor(F.col(order[0]) * buckets).cast("int"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = df.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum")).select(
        *groups, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(before, [*groups, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_bucket", "_before", "_inside"))


def per_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str) -> DataFrame:
    """Apply a function to the Arrow batches of a frame; None stands for no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                if batch.num_rows and (out := function(batch)) is not None:
                    yield out

    return df.mapInArrow(run, schema)


def key_map(df: DataFrame, key: str) -> np.ndarray:
    """Which leading bits the 64-bit hashes in column ``key`` have; 64 values to a number.

    The map takes 16 MB whatever the size of the table.
    """
    bits = df.select(F.shiftrightunsigned(key, 64 - MAP_BITS + 6).alias("at"), F.expr(
        f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - MAP_BITS}) & 63 as int))")
        .alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    out[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return out


def in_map(seen: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys the table of a map may hold; no held key is missed."""
    slot = keys >> np.uint64(64 - MAP_BITS)
    return (seen[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))
            & np.uint64(1)).astype(bool)


def may_hold(seen: np.ndarray, key: Column) -> Column:
    """``in_map`` for a column without nulls."""
    @F.arrow_udf("boolean")
    def held(keys: pa.Array) -> pa.Array:
        return pa.array(in_map(seen, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return held(key)
