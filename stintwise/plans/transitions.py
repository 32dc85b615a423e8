"""State-action-reward transitions for reinforcement learning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEXT_FIELDS = ["position", "gap_to_leader", "gap_to_ahead", "tire_age_laps", "pit_stops_count",
               "fuel_remaining_kg", "last_lap_time_ms"]


def _num(c) -> F.Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def driving_mode(last: F.Column, best: F.Column) -> F.Column:
    """PUSH below 1.005 of the best lap so far, SAVE above 1.02, else BALANCED."""
    ratio = F.try_divide(last.cast("double"), best.cast("double"))
    valid = (last > 0) & (best > 0)
    return (F.when(valid & (ratio < 1.005), "PUSH").when(valid & (ratio > 1.02), "SAVE")
            .otherwise("BALANCED"))


def rl_transitions(state: DataFrame, seasons: Sequence[int] = tuple(range(2018, 2025))) -> DataFrame:
    """One transition per state row that has a later row for the same car.

    The next row is the car's next higher lap. Numbers are 0 when null,
    compounds empty when null and weather 'dry' when null. ``pit`` is set
    when the stop count rises; ``compound`` is then the next compound.
    ``reward`` is places gained.
    """
    car = Window.partitionBy("race_id", "driver_id").orderBy("lap_number")
    nxt = F.lead(F.struct(*NEXT_FIELDS, "tire_compound")).over(car)
    rows = (state.where(F.col("season").isin(*[int(s) for s in seasons]))
            .withColumn("_n", nxt).where(F.col("_n").isNotNull()))
    pit = (F.coalesce(F.col("_n.pit_stops_count"), F.lit(0))
           > F.coalesce(F.col("pit_stops_count"), F.lit(0))).cast("int")
    next_comp = F.coalesce(F.col("_n.tire_compound"), F.lit(""))
    return rows.select(
        "race_id", "driver_id", "lap_number",
        _num(F.col("position")).alias("position"),
        F.coalesce(F.col("tire_compound"), F.lit("")).alias("tire_compound"),
        F.coalesce(F.col("weather"), F.lit("dry")).alias("weather"),
        pit.alias("pit"),
        F.when(pit == 1, next_comp).otherwise(F.lit("")).alias("compound"),
        driving_mode(F.col("last_lap_time_ms"), F.col("best_lap_time_ms")).alias("driving_mode"),
        (_num(F.col("position")) - _num(F.col("_n.position"))).alias("reward"),
        *[_num(F.col(f"_n.{c}")).alias(f"next_{c}") for c in NEXT_FIELDS],
        next_comp.alias("next_tire_compound"))


def transition_counts(transitions: DataFrame, races: DataFrame) -> DataFrame:
    """Transitions per race of ``races``; races without data count 0."""
    counts = transitions.groupBy("race_id").count()
    return (races.select("race_id").distinct().join(counts, "race_id", "left")
            .select("race_id", F.coalesce(F.col("count"), F.lit(0)).alias("transitions")))
