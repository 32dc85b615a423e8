"""Race laps released as dataset versions, from raw to training set."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.jobs import state, training
from stintwise.sources.tables import Tables
from stintwise.sources.versions import VersionStore


def release_race_laps(spark: SparkSession, root: str, store: VersionStore) -> list[int]:
    """Release the raw laps, the race state, the model features and the training split."""
    steps = {"raw": lambda: Tables(spark, root).lap_timings,
             "clean": lambda: state.state_vectors(spark, root),
             "features": lambda: training.training_features(spark, root),
             "training": lambda: training.latest_season_holdout(spark, root)}
    return [store.release(made(), name) for name, made in steps.items()]


def version_report(store: VersionStore) -> DataFrame:
    """Rows and races of each complete version, as readers see it."""
    current = store.current()
    return reduce(DataFrame.unionByName, [
        store.read(e.version).agg(F.count("*").alias("rows"), F.countDistinct("race_id").alias("races"))
        .select(F.lit(e.version).alias("version"), F.lit(e.name).alias("name"), "rows", "races",
                F.lit(e.version == current).alias("is_current"))
        for e in store.entries() if e.version])
