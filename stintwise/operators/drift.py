"""How far the features of recent races have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIFT_FEATURES = ["lap_time_ms", "tire_age_laps", "gap_to_car_ahead_ms", "gap_to_leader_ms",
                  "position", "lap_time_delta"]
RANGE = 1000


def cumulative_counts(counts: DataFrame, by: Sequence[str], value: str, n: str) -> DataFrame:
    """``counts`` with ``upto``: the sum of ``n`` over the group's values up to this one.

    Values are numbers, each once in its group. They are added up within ranges of
    ``RANGE``, and the totals of the lower ranges come on top, so that no task sorts all
    values of a group.
    """
    ranged = counts.withColumn("_range", F.floor(F.col(value) / RANGE))
    lower = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy(*by, "_range").agg(F.sum(n).alias("_n")).select(
        *by, "_range", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*by, "_range").orderBy(value)
    return (ranged.withColumn("_inside", F.sum(n).over(inside)).join(before, [*by, "_range"])
            .withColumn("upto", F.col("_before") + F.col("_inside"))
            .drop("_range", "_before", "_inside"))


def feature_drift(laps: DataFrame, features: Sequence[str] = tuple(DRIFT_FEATURES)) -> DataFrame:
    """Each race of split 'eval' against all rows of split 'train', feature by feature.

    ``shift`` is the difference of the means in standard deviations of the training values.
    ``distance`` is the greatest difference between the two distributions (Kolmogorov and
    Smirnov). Between two values of a race its share stays the same and the training share
    only rises, so the greatest difference lies at a value of the race or just below one.
    """
    race = F.when(F.col("split") == "eval", F.col("race_id"))
    values = laps.select(F.col("split"), race.alias("race_id"), F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f in features])))
    counts = values.groupBy("split", "race_id", "feature", "value").agg(F.count("*").alias("n"))
    known = counts.where(F.col("value").isNotNull())
    train = known.where(F.col("split") == "train")

    # One row for each feature.
    mean = train.groupBy("feature").agg(
        F.sum("n").alias("train_rows"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("train_mean"))
    spread = (train.join(F.broadcast(mean), "feature").groupBy("feature").agg(
        F.first("train_rows").alias("train_rows"), F.first("train_mean").alias("train_mean"),
        F.sum(F.col("n") * (F.col("value") - F.col("train_mean")) ** 2).alias("squares")))
    trained = spread.select("feature", "train_rows", "train_mean", F.when(
        F.col("train_rows") > 1,
        F.sqrt(F.col("squares") / (F.col("train_rows") - 1))).alias("deviation"))

    domain = known.groupBy("feature", "value").agg(
        F.sum(F.when(F.col("split") == "train", F.col("n")).otherwise(0)).alias("here"))
    shares = cumulative_counts(domain, ["feature"], "value", "here")
    of_race = Window.partitionBy("race_id", "feature")
    apart = (known.where(F.col("split") == "eval").join(shares, ["feature", "value"])
             .join(F.broadcast(trained.select("feature", "train_rows")), "feature")
             .withColumn("seen", F.sum("n").over(of_race.orderBy("value")))
             .withColumn("all", F.sum("n").over(of_race))
             .groupBy("race_id", "feature").agg(F.max(F.greatest(
                 F.abs(F.col("seen") / F.col("all") - F.col("upto") / F.col("train_rows")),
                 F.abs((F.col("seen") - F.col("n")) / F.col("all")
                       - (F.col("upto") - F.col("here")) / F.col("train_rows")))).alias("distance")))
    has = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    races = counts.where(F.col("split") == "eval").groupBy("race_id", "feature").agg(
        F.sum(has).alias("race_rows"),
        (F.sum(F.col("value") * F.col("n")) / F.nullif(F.sum(has), F.lit(0))).alias("race_mean"))
    return (races.join(F.broadcast(trained), "feature", "left")
            .join(apart, ["race_id", "feature"], "left")
            .select("race_id", "feature", "race_rows",
                    F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "race_mean", "train_mean",
                    ((F.col("race_mean") - F.col("train_mean"))
                     / F.nullif("deviation", F.lit(0.0))).alias("shift"), "distance"))
