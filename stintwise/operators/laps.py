"""Race-session lap features for the lap models.

``clean_laps`` joins race-session laps to their telemetry summary and keeps
plausible complete laps. ``lap_feature_table`` then derives every per-lap
feature in one pass: the clean rows are hash partitioned by ``race_id`` once,
and all windows (per car, per lap, per race) run on that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.constants import STANDARD_COMPOUNDS
from stintwise.functions.frames import attach_row, clip, safe_std
from stintwise.functions.parsing import timedelta_seconds
from stintwise.functions.stats import exact_percentiles
from stintwise.operators.telemetry import telemetry_lap_summary

DURATION_COLUMNS = ["lap_time", "sector1_time", "sector2_time", "sector3_time",
                    "pit_in_time", "pit_out_time"]

CLEAN_COLUMNS = [
    "race_id", "season", "round", "driver", "lap_number", "lap_time", "tyre_life",
    "stint", "compound", "mean_throttle", "mean_speed",
    "compound_SOFT", "compound_MEDIUM", "compound_HARD", "compound_INTERMEDIATE",
    "compound_WET", "fuel_consumed", "driving_style",
]

# Telemetry statistics that only some models use.
TELEMETRY_EXTRAS = ["std_throttle", "mean_brake", "std_brake", "max_speed"]

# Era boundaries by season, as used for slicing and era standardisation.
ERA_PRE_2010 = "pre-2010 (NA)"
ERA_2010_2013 = "2010-2013 (V8 KERS)"
ERA_HYBRID = "2014+ (hybrid)"


def era_of(season) -> F.Column:
    s = F.col(season) if isinstance(season, str) else season
    return (F.when(s < 2010, F.lit(ERA_PRE_2010))
            .when(s <= 2013, F.lit(ERA_2010_2013))
            .otherwise(F.lit(ERA_HYBRID)))


def race_session_rows(session_laps: DataFrame, require: tuple[str, ...] = ("driver", "lap_number"),
                      session_type: str = "R", partition_by: list | None = None) -> DataFrame:
    """Distinct session rows of one session type with duration texts in seconds.

    ``partition_by`` hashes the rows on a subset of their columns before the
    distinct, so a later join or window on that key reuses the shuffle.
    """
    cond = F.col("session_type") == session_type
    for c in require:
        cond = cond & F.col(c).isNotNull()
    rows = session_laps.where(cond)
    if partition_by is not None:
        rows = rows.repartition(*partition_by)
    rows = rows.distinct()
    return rows.select(*[timedelta_seconds(c).alias(c) if c in DURATION_COLUMNS else F.col(c)
                         for c in session_laps.columns])


def clean_laps(session_laps: DataFrame, car_samples: DataFrame,
               extra_compounds: list[str] | None = None,
               telemetry: Sequence[str] = ()) -> DataFrame:
    """Plausible complete race laps with compound flags, fuel use and style.

    Race-session laps are joined to the race-session telemetry summary on
    ``(race_id, driver, lap_number)``; rows need a lap time, tyre life,
    compound and mean throttle, with ``60 < lap_time < 200`` s.
    ``compound_<NAME>`` flags the upper-cased compound for the five standard
    names (and any names passed in ``extra_compounds``). ``telemetry`` names further
    columns of the telemetry summary to keep.
    ``fuel_consumed = 1.8 * mean_throttle / 70``. ``driving_style`` is 0 below
    the exact 0.33 quantile of mean throttle over all kept rows, 2 above the
    0.66 quantile and 1 otherwise.
    """
    # Both sides are hashed on the same integer join key, so the session rows'
    # distinct, the telemetry dedupe and aggregate, and the join share one
    # exchange per side. Session lap numbers are doubles; only integral ones
    # can match a telemetry lap.
    key = ["race_id", "driver", "_lap"]
    summary = (telemetry_lap_summary(car_samples.where(F.col("session_type") == "R"),
                                     partition_by=["race_id", "driver", "lap_number"])
               .select("race_id", "driver", F.col("lap_number").alias("_lap"),
                       "mean_throttle", "mean_speed", *telemetry))
    lap = F.col("lap_number")
    sessions = session_laps.withColumn(
        "_lap", F.when(lap == F.floor(lap), lap.cast("int")))
    kept = (race_session_rows(sessions, partition_by=key)
            .join(summary, key).drop("_lap")
            .where(F.col("lap_time").isNotNull() & F.col("tyre_life").isNotNull()
                   & F.col("compound").isNotNull() & F.col("mean_throttle").isNotNull()
                   & (F.col("lap_time") > 60) & (F.col("lap_time") < 200)))
    up = F.upper("compound")
    flags = [F.when(up == name, 1).otherwise(0).alias(f"compound_{name}")
             for name in STANDARD_COMPOUNDS + list(extra_compounds or [])]
    base = kept.select("race_id", "season", "round", "driver", "lap_number", "lap_time",
                       "tyre_life", "stint", "compound", "mean_throttle", "mean_speed",
                       *flags, *telemetry,
                       (F.lit(1.8) * F.col("mean_throttle") / 70).alias("fuel_consumed"))
    cuts = exact_percentiles(base, "mean_throttle", [0.33, 0.66], names=["_q33", "_q66"])
    return (attach_row(base, cuts.drop("n"))
            .withColumn("driving_style", style_class("mean_throttle", "_q33", "_q66"))
            .drop("_q33", "_q66"))


def style_class(value: str, q33: str, q66: str) -> F.Column:
    v = F.col(value)
    return (F.when(v < F.col(q33), 0).when(v > F.col(q66), 2).otherwise(1)).cast("int")


def other_compounds(session_laps: DataFrame) -> list[str]:
    """Upper-cased race compounds outside the standard five (a small vocabulary)."""
    rows = (session_laps.where((F.col("session_type") == "R") & F.col("compound").isNotNull())
            .select(F.upper("compound").alias("c")).distinct()
            .where(~F.col("c").isin(*STANDARD_COMPOUNDS)).collect())
    return sorted(r["c"] for r in rows)


def lap_feature_table(clean: DataFrame) -> DataFrame:
    """Every per-lap feature of the clean laps, in one partitioned pass.

    Per car, rows are ordered by lap number, and "previous" means the car's
    previous clean row. Adds: ``lap_time_delta`` (change from the previous
    row, 0 on the first, clipped to ±5 s), ``deg_rate_roll3`` (mean delta over
    this and two previous rows), ``total_laps``, ``laps_remaining``,
    ``fuel_load_pct``, ``stint_change``, ``is_pit_lap``, ``laps_to_pit``,
    ``cum_time``, ``position`` (rank of running time on the lap, ties by
    driver), ``next_position``, ``position_change``, ``overtake_success``,
    neighbour differences against the alphabetically previous car
    (``gap_ahead``, ``tyre_delta``, ``speed_delta``), ``is_sc_lap``,
    ``position_5_later``, ``sc_position_change`` and ``pitted_under_sc``.
    """
    rows = clean.repartition("race_id")
    car = Window.partitionBy("race_id", "driver").orderBy("lap_number")
    car_cum = car.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    car_roll3 = car.rowsBetween(-2, Window.currentRow)
    later = Window.partitionBy("race_id", "driver").orderBy(F.col("lap_number").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    race = Window.partitionBy("race_id")
    lap = Window.partitionBy("race_id", "lap_number")
    by_time = lap.orderBy("cum_time", "driver")
    by_name = lap.orderBy("driver")

    prev_time = F.lag("lap_time").over(car)
    prev_stint = F.lag("stint").over(car)
    step1 = (rows
             .withColumn("lap_time_delta",
                         clip(F.coalesce(F.col("lap_time") - prev_time, F.lit(0.0)), -5.0, 5.0))
             .withColumn("stint_change",
                         F.coalesce(F.col("stint") - prev_stint, F.lit(0.0)))
             .withColumn("cum_time", F.sum("lap_time").over(car_cum))
             .withColumn("total_laps", F.max("lap_number").over(race)))
    step2 = (step1
             .withColumn("deg_rate_roll3", F.avg("lap_time_delta").over(car_roll3))
             .withColumn("laps_remaining", F.col("total_laps") - F.col("lap_number"))
             .withColumn("fuel_load_pct", F.greatest(
                 F.lit(0.0), 1 - (F.col("lap_number") - 1) / F.col("total_laps")))
             .withColumn("is_pit_lap", (F.col("stint_change") > 0).cast("int"))
             .withColumn("position", F.row_number().over(by_time).cast("int")))
    first_on_lap = F.row_number().over(by_name) == 1
    step3 = (step2
             .withColumn("_next_pit", F.min(F.when(F.col("is_pit_lap") == 1, F.col("lap_number")))
                         .over(later))
             .withColumn("laps_to_pit", F.coalesce(F.col("_next_pit") - F.col("lap_number"),
                                                   F.col("laps_remaining")))
             .withColumn("next_position", F.lead("position").over(car))
             .withColumn("position_5_later", F.lead("position", 5).over(car))
             .withColumn("gap_ahead", clip(F.when(first_on_lap, F.lit(1.0)).otherwise(
                 F.col("lap_time") - F.lag("lap_time").over(by_name)), -5.0, 5.0))
             .withColumn("tyre_delta", F.when(first_on_lap, F.lit(0.0)).otherwise(
                 F.col("tyre_life") - F.lag("tyre_life").over(by_name)))
             .withColumn("speed_delta", F.when(first_on_lap, F.lit(0.0)).otherwise(
                 F.col("mean_speed") - F.lag("mean_speed").over(by_name)))
             .withColumn("_lap_median", F.median("lap_time").over(lap))
             .withColumn("_race_median", F.median("lap_time").over(race)))
    is_sc = (F.col("_lap_median") > 1.2 * F.col("_race_median")).cast("int")
    return (step3
            .withColumn("position_change", F.col("position") - F.col("next_position"))
            .withColumn("overtake_success",
                        F.coalesce((F.col("position_change") >= 1).cast("int"), F.lit(0)))
            .withColumn("is_sc_lap", is_sc)
            .withColumn("sc_position_change", F.col("position") - F.col("position_5_later"))
            .withColumn("pitted_under_sc",
                        ((F.col("stint_change") > 0) & (is_sc == 1)).cast("int"))
            .drop("_next_pit", "_lap_median", "_race_median"))


LAP_DELTA_COLUMNS = ["race_id", "driver", "lap_number", "lap_time_delta", "deg_rate_roll3",
                     "total_laps", "laps_remaining", "fuel_load_pct", "stint_change",
                     "is_pit_lap", "laps_to_pit"]
LAP_POSITION_COLUMNS = ["race_id", "driver", "lap_number", "cum_time", "position",
                        "next_position", "position_change", "overtake_success", "gap_ahead",
                        "tyre_delta", "speed_delta"]
SAFETY_CAR_COLUMNS = ["race_id", "driver", "lap_number", "is_sc_lap", "position_5_later",
                      "sc_position_change", "pitted_under_sc"]
LAP_FEATURE_COLUMNS = [*CLEAN_COLUMNS, *LAP_DELTA_COLUMNS[3:], *LAP_POSITION_COLUMNS[3:],
                       *SAFETY_CAR_COLUMNS[3:]]


def stint_features(session_laps: DataFrame, fuel_rate: float) -> DataFrame:
    """Tyre age within each stint, time lost against the stint's first lap, fuel left.

    ``fuel_remaining = 110 - lap_number * fuel_rate``, not clipped.
    """
    base = race_session_rows(session_laps, ("driver", "lap_number", "stint"))
    stint = Window.partitionBy("race_id", "driver", "stint").orderBy(
        "lap_number", F.col("lap_time").asc_nulls_last())
    first = F.first("lap_time").over(stint.rowsBetween(Window.unboundedPreceding,
                                                       Window.currentRow))
    return base.select(
        "race_id", "driver", "lap_number", "stint",
        F.row_number().over(stint).cast("int").alias("tire_age"),
        (F.col("lap_time") - first).alias("time_lost"),
        (F.lit(110.0) - F.col("lap_number") * F.lit(float(fuel_rate))).alias("fuel_remaining"))


def training_lap_filter(session_laps: DataFrame, races: DataFrame, results: DataFrame,
                        drivers: DataFrame) -> DataFrame:
    """Training-grade race laps.

    In order: keep ``30 <= lap_time <= 500`` s; drop a retired car's last lap
    (result ``position_text`` 'R', matched through the driver code); drop laps
    whose race-lap median exceeds 1.2 times the race median; then drop laps
    above ``mean + 3 * std`` of the remaining laps of the circuit. Old compound
    names are mapped: 'Option' to 'Soft', 'Prime' to 'Medium'.
    """
    from stintwise.operators.results import result_driver_ids

    base = (race_session_rows(session_laps, ("lap_time",), "R")
            .where((F.col("lap_time") >= 30) & (F.col("lap_time") <= 500)))
    retired = (result_driver_ids(results).where(F.col("position_text") == "R")
               .select("race_id", F.col("driver_id").alias("driver_ref"))
               .join(drivers.select("driver_ref", "code").distinct(), "driver_ref")
               .select("race_id", F.col("code").alias("driver"),
                       F.lit(True).alias("_retired")).distinct())
    car = Window.partitionBy("race_id", "driver")
    race = Window.partitionBy("race_id")
    lap = Window.partitionBy("race_id", "lap_number")
    step1 = (base.join(retired, ["race_id", "driver"], "left")
             .repartition("race_id")
             .withColumn("_last", F.max("lap_number").over(car)))
    step2 = step1.where(~(F.coalesce(F.col("_retired"), F.lit(False))
                          & F.coalesce(F.col("lap_number") == F.col("_last"), F.lit(False))))
    step3 = (step2.withColumn("_lap_med", F.median("lap_time").over(lap))
             .withColumn("_race_med", F.median("lap_time").over(race))
             .where(~(F.col("_lap_med") > 1.2 * F.col("_race_med"))))
    with_circuit = step3.join(races.select("race_id", "circuit_ref"), "race_id", "left")
    limits = with_circuit.groupBy("circuit_ref").agg(
        (F.avg("lap_time") + 3 * F.stddev_samp("lap_time")).alias("_limit"))
    kept = (with_circuit.join(F.broadcast(limits), "circuit_ref", "left")
            .where(F.col("_limit").isNull() | (F.col("lap_time") <= F.col("_limit"))))
    compound = (F.when(F.col("compound") == "Option", F.lit("Soft"))
                .when(F.col("compound") == "Prime", F.lit("Medium"))
                .otherwise(F.col("compound")))
    return kept.select("race_id", "driver", "lap_number", "lap_time",
                       compound.alias("compound"), "tyre_life", "stint")


def era_standardize(clean: DataFrame) -> DataFrame:
    """Z-scores of lap time, throttle and speed within each regulation era.

    A zero or null sample std counts as 1. There are three eras, so the
    statistics frame is three rows and is broadcast.
    """
    cols = ["lap_time", "mean_throttle", "mean_speed"]
    rows = clean.withColumn("era", era_of("season"))
    stats = rows.groupBy("era").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols],
        *[F.stddev_samp(c).alias(f"_s_{c}") for c in cols])
    joined = rows.join(F.broadcast(stats), "era")
    return joined.select(
        "race_id", "driver", "lap_number", "era",
        *[((F.col(c) - F.col(f"_m_{c}")) / safe_std(F.col(f"_s_{c}"))).alias(f"{c}_z")
          for c in cols])


def rebalance_weights(clean: DataFrame) -> DataFrame:
    """Weighted training rows: seasons before 2014 weigh 3, wet laps appear five times."""
    wet = F.upper("compound").isin("INTERMEDIATE", "INTER", "WET")
    return (clean.where(F.col("season") >= 1996)
            .select("race_id", "driver", "lap_number",
                    F.explode(F.sequence(F.lit(1), F.when(wet, 5).otherwise(1))).alias("copy"),
                    "season", "compound",
                    F.when(F.col("season") < 2014, 3.0).otherwise(1.0).alias("weight")))


def approx_driving_style(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Driving-style classes from approximate throttle tertiles (rank error ``1/accuracy``)."""
    cuts = clean.agg(F.percentile_approx("mean_throttle", F.array(F.lit(0.33), F.lit(0.66)),
                                         accuracy).alias("_q"))
    cuts = cuts.select(F.col("_q")[0].alias("q33"), F.col("_q")[1].alias("q66"))
    return (attach_row(clean.select("race_id", "driver", "lap_number", "mean_throttle"), cuts)
            .withColumn("driving_style", style_class("mean_throttle", "q33", "q66")))
