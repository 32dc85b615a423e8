"""Partitioned stores: JSON quality reports and incremental state vectors."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.session import ensure_checkpoint_dir

REPORT_SCHEMA = "report string, payload string, dataset string"


def write_reports(reports: DataFrame, path: str) -> None:
    """Store report rows as JSON partitioned by dataset.

    Dynamic partition overwrite replaces only the datasets present in this
    write, so a new report of one dataset leaves the others untouched, and
    writing the same report again leaves the store as it was.
    """
    (reports.select("dataset", "report", "payload").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dataset").json(path))


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stored report rows."""
    return spark.read.schema(REPORT_SCHEMA).json(path).select("dataset", "report", "payload")


def as_report(df: DataFrame, report: str, dataset_col: str = "dataset") -> DataFrame:
    """Report rows ``(dataset, report, payload)`` with each row as JSON text."""
    others = [c for c in df.columns if c != dataset_col]
    return df.select(F.col(dataset_col).alias("dataset"), F.lit(report).alias("report"),
                     F.to_json(F.struct(*others)).alias("payload"))


def check_reports(results: DataFrame) -> DataFrame:
    """Check results as report rows, one for each dataset and check."""
    return results.select("dataset", F.col("check").alias("report"), F.to_json(F.struct(
        "passed", "critical", "failed_rows", "total_rows")).alias("payload"))


def _exists(path: str) -> bool:
    if "://" in path and not path.startswith("file:"):
        return True
    return os.path.exists(path.replace("file:", ""))


def stored_races(spark: SparkSession, store: str) -> DataFrame | None:
    """Distinct race ids in the store (from partition folders), or None if it is empty."""
    if not _exists(store):
        return None
    try:
        return spark.read.parquet(store).select("race_id").distinct()
    except Exception as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err) or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def refresh_features(spark: SparkSession, lap_timings: DataFrame,
                     compute: Callable[[DataFrame], DataFrame], store: str,
                     force: Sequence[int] = ()) -> DataFrame:
    """Store state vectors of races not yet stored, plus forced ones; return the new rows.

    ``compute`` builds the state from a lap-timing frame; it is given only
    the selected races' laps (a semi-join), so work is proportional to what
    is missing. Written races replace their own ``season/race_id``
    partitions; a selection with no rows writes nothing.
    """
    candidates = lap_timings.select("race_id").distinct()
    have = stored_races(spark, store)
    todo = candidates if have is None else candidates.join(have, "race_id", "left_anti")
    if force:
        forced = candidates.where(F.col("race_id").isin(*[int(r) for r in force]))
        todo = todo.unionByName(forced).distinct()
    # The selection is checkpointed to the shared folder: later steps read
    # that copy, not the store they are about to replace, and the race list
    # never passes through the driver.
    ensure_checkpoint_dir(spark)
    todo = todo.checkpoint(eager=True)
    if todo.limit(1).count() == 0:
        return spark.createDataFrame([], compute(lap_timings.limit(0)).schema)
    laps = lap_timings.join(todo, "race_id", "left_semi")
    rows = compute(laps)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("season", "race_id").parquet(store))
    return read_store(spark, store).join(todo, "race_id", "left_semi")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The store with its partition columns typed as in the state table."""
    return (spark.read.parquet(store).withColumn("race_id", F.col("race_id").cast("bigint"))
            .withColumn("season", F.col("season").cast("int")))


def read_features(spark: SparkSession, store: str, seasons: Sequence[int],
                  driver_id: str | None = None) -> DataFrame:
    """Stored state rows of the given seasons (partition-pruned), optionally one driver."""
    df = read_store(spark, store).where(F.col("season").isin(*[int(s) for s in seasons]))
    if driver_id is not None:
        df = df.where(F.col("driver_id") == driver_id)
    return df
