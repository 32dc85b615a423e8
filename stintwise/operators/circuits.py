"""Profiles of circuits: races, lap record, cost of a stop and elevation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.parsing import clock_seconds, lap_time_ms
from stintwise.functions.stats import exact_percentiles


def circuit_profiles(circuits: DataFrame, races: DataFrame, lap_timings: DataFrame,
                     pit_stops: DataFrame, samples: DataFrame) -> DataFrame:
    """One row for each circuit; what no lap, stop or sample shows is null.

    Laps and samples shrink to one row for each race before they meet the circuits, so that
    a busy circuit doesn't gather them in one task.
    """
    held = races.select("race_id", "circuit_ref")
    lap = F.struct(lap_time_ms("time").alias("ms"), "season", "round", "race_id", "driver_ref", "lap")
    records = (lap_timings.select("race_id", lap.alias("lap"))
               .where(F.col("lap.ms").between(60_000, 300_000))
               .groupBy("race_id").agg(F.min("lap").alias("lap")).join(held, "race_id")
               .groupBy("circuit_ref").agg(F.min("lap").alias("record")))
    stops = (pit_stops.distinct().select("race_id", clock_seconds("duration").alias("seconds"))
             .where(F.col("seconds").between(1.5, 60)).join(held, "race_id"))
    losses = exact_percentiles(stops, "seconds", [0.5], by=["circuit_ref"], names=["pit_loss_s"])
    heights = (samples.groupBy("race_id").agg(F.max("z").alias("high"), F.min("z").alias("low"))
               .join(held, "race_id").groupBy("circuit_ref")
               .agg(((F.max("high") - F.min("low")) / 10).alias("elevation_m")))
    return (circuits.select("circuit_ref", "length_m")
            .join(held.groupBy("circuit_ref").agg(F.count("*").alias("races")), "circuit_ref", "left")
            .join(records, "circuit_ref", "left").join(losses.drop("n"), "circuit_ref", "left")
            .join(heights, "circuit_ref", "left")
            .select("circuit_ref", "length_m", F.coalesce("races", F.lit(0)).alias("races"),
                    F.col("record.ms").alias("record_ms"),
                    F.col("record.race_id").alias("record_race_id"),
                    F.col("record.driver_ref").alias("record_driver_id"), "pit_loss_s", "elevation_m"))
