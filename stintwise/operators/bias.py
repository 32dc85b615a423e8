"""Representation statistics of race laps by era, team tier, circuit type and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.functions.frames import attach_row
from stintwise.functions.parsing import lap_time_ms, rain_flag
from stintwise.operators.laps import ERA_2010_2013, ERA_HYBRID, ERA_PRE_2010, era_of
from stintwise.operators.results import result_driver_ids

# Team-name substrings of the top tier, then of the midfield; anything else is a backmarker.
TOP_TEAMS = ["ferrari", "mercedes", "red_bull", "mclaren", "williams", "lotus_f1", "brawn",
             "renault", "alpine"]
MID_TEAMS = ["force_india", "racing_point", "aston_martin", "haas", "alfa", "toro_rosso",
             "alphatauri", "sauber"]

# Circuit-name substrings of street circuits, then of mixed circuits; others are permanent.
STREET_CIRCUITS = ["monaco", "singapore", "baku", "azerbaijan", "jeddah", "las_vegas", "miami",
                   "long_beach"]
MIXED_CIRCUITS = ["albert_park", "hungaroring", "marina_bay", "istanbul"]

SLICES = ([("era", s) for s in (ERA_PRE_2010, ERA_2010_2013, ERA_HYBRID)]
          + [("team", s) for s in ("top", "mid", "backmarker")]
          + [("circuit", s) for s in ("street", "mixed", "permanent")]
          + [("weather", s) for s in ("wet", "dry")])

LAP_COLUMNS = ["race_id", "season", "round", "driver_ref", "lap", "position", "time"]


def _normalise(col: Column) -> Column:
    return F.translate(F.lower(col), " -", "__")


def _contains_any(col: Column, words: list[str]) -> Column:
    out = F.lit(False)
    for w in words:
        out = out | F.coalesce(col.contains(w), F.lit(False))
    return out


def team_tier(name: Column | str) -> Column:
    n = _normalise(F.col(name) if isinstance(name, str) else name)
    return (F.when(_contains_any(n, TOP_TEAMS), F.lit("top"))
            .when(_contains_any(n, MID_TEAMS), F.lit("mid")).otherwise(F.lit("backmarker")))


def circuit_type(ref: Column | str) -> Column:
    n = _normalise(F.col(ref) if isinstance(ref, str) else ref)
    return (F.when(_contains_any(n, STREET_CIRCUITS), F.lit("street"))
            .when(_contains_any(n, MIXED_CIRCUITS), F.lit("mixed"))
            .otherwise(F.lit("permanent")))


def slice_stats(lap_timings: DataFrame, races: DataFrame, results: DataFrame,
                session_laps: DataFrame) -> DataFrame:
    """Count, share, mean and std lap time and missing rate for all 11 slices.

    Each lap row is expanded into its four slice memberships and aggregated
    once; the fixed slice list is then joined so that empty slices appear.
    Values are rounded to one decimal.
    """
    spark = lap_timings.sparkSession
    base = lap_timings.select(*LAP_COLUMNS).distinct()
    teams = (result_driver_ids(results).where(F.col("driver_id").isNotNull())
             .groupBy("race_id", F.col("driver_id").alias("driver_ref"))
             .agg(F.min("constructor_name").alias("constructor_name")))
    circuits = races.select("race_id", "circuit_ref")
    wet = session_laps.groupBy("race_id").agg(F.bool_or(rain_flag("rainfall")).alias("_wet"))
    nulls = sum(F.col(c).isNull().cast("int") for c in LAP_COLUMNS)
    rows = (base.join(teams, ["race_id", "driver_ref"], "left")
            .join(circuits, "race_id", "left").join(wet, "race_id", "left")
            .select((lap_time_ms("time") / 1000.0).alias("_s"), nulls.alias("_nulls"),
                    F.array(
                        F.struct(F.lit("era").alias("dimension"), era_of("season").alias("slice")),
                        F.struct(F.lit("team").alias("dimension"),
                                 team_tier("constructor_name").alias("slice")),
                        F.struct(F.lit("circuit").alias("dimension"),
                                 circuit_type("circuit_ref").alias("slice")),
                        F.struct(F.lit("weather").alias("dimension"),
                                 F.when(F.coalesce(F.col("_wet"), F.lit(False)), "wet")
                                 .otherwise("dry").alias("slice")))
                    .alias("_m")))
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    per = (rows.select("_s", "_nulls", F.inline("_m"))
           .groupBy("dimension", "slice")
           .agg(F.count(F.lit(1)).alias("lap_count"), F.avg("_s").alias("_mean"),
                F.stddev_samp("_s").alias("_std"), F.sum("_nulls").alias("_null_cells")))
    fixed = spark.createDataFrame(SLICES, "dimension string, slice string")
    joined = attach_row(fixed.join(per, ["dimension", "slice"], "left"), total)
    count = F.coalesce(F.col("lap_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "dimension", "slice", count.alias("lap_count"),
        F.round(F.coalesce(F.try_divide(100.0 * count, F.col("_total")), F.lit(0.0)), 1)
        .alias("share"),
        F.round("_mean", 1).alias("mean_lap_s"), F.round("_std", 1).alias("std_lap_s"),
        F.round(F.try_divide(100.0 * F.col("_null_cells"), count * len(LAP_COLUMNS)), 1)
        .alias("null_pct"))


def bias_findings(stats: DataFrame, under: float = 5.0, missing: float = 20.0) -> DataFrame:
    """Absent, under-represented and mostly-missing slices from the rounded statistics."""
    presence = F.when(F.col("lap_count") == 0, F.struct(F.lit("absent").alias("finding"),
                                                        F.col("share").alias("value"))) \
        .when(F.col("share") < under, F.struct(F.lit("under_represented").alias("finding"),
                                               F.col("share").alias("value")))
    miss = F.when(F.col("null_pct") > missing, F.struct(F.lit("high_missing").alias("finding"),
                                                        F.col("null_pct").alias("value")))
    return (stats.select("dimension", "slice", F.explode(F.array_compact(F.array(presence, miss)))
                         .alias("f"))
            .select("dimension", "slice", "f.finding", "f.value"))
