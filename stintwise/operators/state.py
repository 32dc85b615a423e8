"""Per-lap race state for every car of every race.

The state table is the base of the strategy, standings and training jobs.
Physical layout: the lap rows are deduplicated and joined to stop flags and
race-session tyre data on the full lap key ``(race_id, driver_ref, lap)``, so
the three inputs meet in one shuffle; the joined rows are then hash
partitioned by ``race_id`` once, which satisfies both the per-car windows and
the per-lap windows, so the window chain adds no further exchange. A race is
a few thousand lap rows at most, so race partitions stay small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.constants import FUEL_START_KG
from stintwise.functions.parsing import lap_time_ms, rain_flag, timedelta_seconds

LAP_KEY = ["race_id", "driver_ref", "lap"]

STATE_COLUMNS = [
    "race_id", "season", "round", "driver_id", "lap_number", "position",
    "gap_to_leader", "gap_to_ahead", "tire_compound", "tire_age_laps",
    "pit_stop_flag", "pit_stops_count", "fuel_remaining_kg", "track_temp",
    "air_temp", "weather", "last_lap_time_ms", "best_lap_time_ms",
    "sector1_time", "sector2_time", "sector3_time",
]


def parse_lap_times(lap_timings: DataFrame) -> DataFrame:
    """Every lap timing row with its lap time in integer milliseconds.

    Text is stripped; seconds (``'97.284'``) and ``M:SS.fff`` parse, anything
    else (empty, ``'nan'``, ``H:MM:SS.fff``) is null. Repeated rows stay.
    """
    return lap_timings.select(
        "race_id", "driver_ref", "lap", "position",
        F.col("time").alias("time_text"),
        lap_time_ms("time").alias("lap_time_ms"),
    )


def driver_codes(drivers: DataFrame) -> DataFrame:
    """Distinct ``(driver_ref, code)`` pairs of the driver dimension with a code."""
    return (drivers.where(F.col("code").isNotNull() & F.col("driver_ref").isNotNull())
            .select("driver_ref", "code").distinct())


def race_session_laps(session_laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Race-session tyre, sector and weather data keyed by ``(race_id, driver_ref, lap)``.

    Session rows carry the 3-letter feed code; the driver dimension maps it to
    the slug. One row per key: repeated rows collapse, and if a key still has
    several rows the smallest by value is kept so that the result is stable.
    """
    fields = F.struct(
        F.col("compound").alias("tire_compound"),
        F.col("tyre_life"),
        timedelta_seconds("sector1_time").alias("sector1_time"),
        timedelta_seconds("sector2_time").alias("sector2_time"),
        timedelta_seconds("sector3_time").alias("sector3_time"),
        F.col("track_temp"), F.col("air_temp"),
        rain_flag("rainfall").alias("wet"),
    )
    per_code = (
        session_laps
        .where((F.col("session_type") == "R") & F.col("driver").isNotNull()
               & F.col("lap_number").isNotNull()
               & (F.col("lap_number") == F.floor("lap_number")))
        .select("race_id", F.col("driver").alias("code"),
                F.col("lap_number").cast("int").alias("lap"), fields.alias("s"))
        .groupBy("race_id", "code", "lap").agg(F.min("s").alias("s"))
    )
    return (per_code.join(driver_codes(drivers), "code")
            .select("race_id", "driver_ref", "lap", "s.*"))


def stop_laps(pit_stops: DataFrame) -> DataFrame:
    """Distinct logged stop laps ``(race_id, driver_ref, lap)``; repeats count once."""
    return (pit_stops.select(*LAP_KEY).where(
        F.col("race_id").isNotNull() & F.col("driver_ref").isNotNull() & F.col("lap").isNotNull())
        .distinct().withColumn("pit_stop_flag", F.lit(1)))


def state_vectors(lap_timings: DataFrame, pit_stops: DataFrame,
                  session_laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Running race state per race, driver and lap, for all races at once.

    - ``gap_to_leader``: running time minus the lap's smallest running time, s.
    - ``gap_to_ahead``: running time minus that of the car before it on the lap
      (ordered by running time, nulls last, then driver), s; null for the first.
    - Running time is the sum of the car's parsed lap times so far and is null
      on a lap whose own time is null; a missing lap therefore shortens it.
    - ``pit_stop_flag`` marks logged stop laps; ``pit_stops_count`` sums them.
    - ``fuel_remaining_kg = 110 * max(0, 1 - (lap - 1) / max(L, 1))`` with L the
      car's own last lap.
    - Tyre, sector and weather fields come from the race-session lap of the
      same car (matched through the driver code); tyre age is 0 when absent.
    """
    laps = (lap_timings.select("race_id", "season", "round", "driver_ref", "lap",
                               "position", "time")
            .dropDuplicates(LAP_KEY)
            .withColumn("ms", lap_time_ms("time")))
    joined = (laps.join(stop_laps(pit_stops), LAP_KEY, "left")
              .join(race_session_laps(session_laps, drivers), LAP_KEY, "left")
              .repartition("race_id"))

    car = Window.partitionBy("race_id", "driver_ref")
    car_cum = car.orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_lap = Window.partitionBy("race_id", "lap")
    ms = F.col("ms")

    cum = F.when(ms.isNotNull(), F.sum(ms).over(car_cum))
    with_cum = joined.withColumn("cum_ms", cum)
    ahead = Window.partitionBy("race_id", "lap").orderBy(
        F.col("cum_ms").asc_nulls_last(), F.col("driver_ref"))
    last_lap = F.max("lap").over(car)

    return with_cum.select(
        "race_id", "season", "round",
        F.col("driver_ref").alias("driver_id"),
        F.col("lap").alias("lap_number"),
        "position",
        ((F.col("cum_ms") - F.min("cum_ms").over(on_lap)) / 1000.0).alias("gap_to_leader"),
        ((F.col("cum_ms") - F.lag("cum_ms").over(ahead)) / 1000.0).alias("gap_to_ahead"),
        "tire_compound",
        F.coalesce(F.col("tyre_life"), F.lit(0.0)).cast("int").alias("tire_age_laps"),
        F.coalesce(F.col("pit_stop_flag"), F.lit(0)).alias("pit_stop_flag"),
        F.sum(F.coalesce(F.col("pit_stop_flag"), F.lit(0))).over(car_cum).cast("int")
        .alias("pit_stops_count"),
        (F.lit(FUEL_START_KG) * F.greatest(
            F.lit(0.0), 1 - (F.col("lap") - 1) / F.greatest(last_lap, F.lit(1))))
        .alias("fuel_remaining_kg"),
        "track_temp", "air_temp",
        F.when(F.col("wet"), F.lit("wet")).otherwise(F.lit("dry")).alias("weather"),
        ms.alias("last_lap_time_ms"),
        F.when(ms.isNotNull(), F.min(ms).over(car_cum)).alias("best_lap_time_ms"),
        "sector1_time", "sector2_time", "sector3_time",
    )
