"""Race results, driver dimension and race catalog operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise.functions.frames import numbered
from stintwise.functions.parsing import (blank_to_null, dict_text_entry, parse_race_key,
                                         race_key, strip)


def result_driver_ids(results: DataFrame) -> DataFrame:
    """Results with ``driver_id`` (flat slug, else the ``driverId`` of the dict text)
    and ``code`` (the ``code`` entry of the dict text, null when absent or None)."""
    flat = F.when(strip("driver_ref") != "", F.col("driver_ref"))
    return results.withColumn(
        "driver_id", F.coalesce(flat, dict_text_entry("driver_info", "driverId"))
    ).withColumn("code", dict_text_entry("driver_info", "code"))


def nested_driver_ids(results: DataFrame) -> DataFrame:
    """Driver slug and code recovered for every result row; repeats kept."""
    return result_driver_ids(results).select("race_id", "number", "position", "driver_id", "code")


def race_key_codec(races: DataFrame) -> DataFrame:
    """Text race key ``season_round`` for each race, and the pair parsed back from it."""
    keyed = races.select("race_id", "season", "round",
                         race_key("season", "round").alias("race_key"))
    season, round_ = parse_race_key("race_key")
    return keyed.select("race_id", "season", "round", "race_key",
                        season.alias("parsed_season"), round_.alias("parsed_round"))


def _encode(df: DataFrame, column: str, name: str) -> DataFrame:
    """Zero-based code of ``column`` among its sorted distinct non-null values; null is -1.

    The vocabulary (drivers, constructors or circuits) is small, so it is
    ranked in one partition and joined back.
    """
    vocab = (df.select(column).where(F.col(column).isNotNull()).distinct()
             .withColumn(name, (F.row_number().over(Window.orderBy(column)) - 1).cast("int")))
    return (df.join(vocab, column, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(-1))))


def result_features(results: DataFrame, races: DataFrame) -> DataFrame:
    """Clean results with label codes and recent-form averages.

    Keeps rows with ``grid > 0`` and ``0 < position <= 20``. The form averages
    are the mean finishing position of the previous (up to) five rows of the
    driver in ``(season, round, race_id)`` order, and of the constructor in
    ``(season, driver code, round, race_id)`` order; 10.0 when there are none.
    """
    base = (result_driver_ids(results.distinct())
            .join(races.select("race_id", "circuit_ref"), "race_id", "left")
            .where(F.col("grid").isNotNull() & F.col("position").isNotNull()
                   & (F.col("grid") > 0) & (F.col("position") > 0) & (F.col("position") <= 20)))
    coded = _encode(_encode(_encode(base, "driver_id", "driver_encoded"),
                            "constructor_ref", "constructor_encoded"),
                    "circuit_ref", "circuit_encoded")
    drv = Window.partitionBy("driver_id").orderBy(
        "season", "round", "race_id", "position", "constructor_ref").rowsBetween(-5, -1)
    con = Window.partitionBy("constructor_ref").orderBy(
        "season", "driver_encoded", "round", "race_id", "position").rowsBetween(-5, -1)
    return coded.select(
        "race_id", "season", "round", "driver_id", "constructor_ref", "circuit_ref",
        "grid", "position", "points", "driver_encoded", "constructor_encoded",
        "circuit_encoded",
        F.coalesce(F.avg("position").over(drv), F.lit(10.0)).alias("driver_avg_finish"),
        F.coalesce(F.avg("position").over(con), F.lit(10.0)).alias("constructor_avg_finish"))


def results_stop_alignment(results: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stop counts per result (expected 0-5) and stops that belong to no result."""
    res = (result_driver_ids(results.distinct()).where(F.col("driver_id").isNotNull())
           .select("race_id", "driver_id").distinct())
    stops = (pit_stops.select("race_id", "driver_ref", "stop").distinct()
             .groupBy("race_id", F.col("driver_ref").alias("driver_id"))
             .agg(F.count(F.lit(1)).alias("stops")))
    matched = res.join(stops, ["race_id", "driver_id"], "left").select(
        "race_id", "driver_id", F.lit("result").alias("kind"),
        F.coalesce(F.col("stops"), F.lit(0)).cast("bigint").alias("stops"))
    matched = matched.withColumn("in_range", F.col("stops").between(0, 5))
    orphans = stops.join(res, ["race_id", "driver_id"], "left_anti").select(
        "race_id", "driver_id", F.lit("orphan").alias("kind"),
        F.col("stops").cast("bigint"), F.lit(False).alias("in_range"))
    return matched.unionByName(orphans)


def career_stats(results: DataFrame, lap_timings: DataFrame) -> DataFrame:
    """Career totals per driver; drivers seen only in lap data get zero totals."""
    res = result_driver_ids(results.distinct()).where(F.col("driver_id").isNotNull())
    with_results = res.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.countDistinct("race_id").alias("races"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.count_if(F.col("position") <= 3).alias("podiums"),
        F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
        F.sort_array(F.collect_set("season")).alias("seasons"))
    from_laps = (lap_timings.where(F.col("driver_ref").isNotNull())
                 .groupBy(F.col("driver_ref").alias("driver_id"))
                 .agg(F.countDistinct("race_id").alias("races"),
                      F.sort_array(F.collect_set("season")).alias("seasons"))
                 .join(with_results.select("driver_id"), "driver_id", "left_anti")
                 .select("driver_id", F.lit(0).cast("bigint").alias("results"), "races",
                         F.lit(0).cast("bigint").alias("wins"),
                         F.lit(0).cast("bigint").alias("podiums"),
                         F.lit(0.0).alias("points"), "seasons"))
    return with_results.unionByName(from_laps)


def driver_directory(drivers: DataFrame, results: DataFrame, lap_timings: DataFrame) -> DataFrame:
    """Every driver of the dimension with identity fields and career totals."""
    dim = drivers.where(F.col("driver_ref").isNotNull()).dropDuplicates(["driver_ref"])
    stats = career_stats(results, lap_timings).withColumnRenamed("driver_id", "driver_ref")
    joined = dim.join(stats, "driver_ref", "left")
    return joined.select(
        "driver_ref", "code", strip("given_name").alias("given_name"),
        strip("family_name").alias("family_name"), "nationality",
        F.coalesce(F.col("races"), F.lit(0).cast("bigint")).alias("races"),
        F.coalesce(F.col("wins"), F.lit(0).cast("bigint")).alias("wins"),
        F.coalesce(F.col("podiums"), F.lit(0).cast("bigint")).alias("podiums"),
        F.coalesce(F.col("points"), F.lit(0.0)).alias("points"))


def race_catalog(lap_timings: DataFrame, races: DataFrame) -> DataFrame:
    """Races with lap data, with name and circuit when known, in calendar order.

    Races are numbered within their season, and the seasons before it are added.
    """
    listed = lap_timings.groupBy("race_id").agg(F.min("season").alias("season"),
                                                F.min("round").alias("round"))
    named = listed.join(races.select("race_id", strip("race_name").alias("race_name"),
                                     "circuit_ref"), "race_id", "left")
    return numbered(named, [], F.col("season"), ["round", "race_id"]).select(
        "race_id", "season", "round", "race_name", "circuit_ref",
        F.col("number").cast("int").alias("ordinal"))


def sanitize_records(df: DataFrame) -> DataFrame:
    """Drop all-null rows, strip text, turn blanks into null, drop exact repeats."""
    kept = df.dropna(how="all")
    cols = [blank_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.StringType)
            else F.col(f.name) for f in df.schema.fields]
    return kept.select(*cols).distinct()
