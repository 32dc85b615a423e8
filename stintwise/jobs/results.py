"""Results, driver and catalog jobs over the tables stored under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators import results as rs
from stintwise.sources.tables import Tables


def nested_driver_ids(spark: SparkSession, root: str) -> DataFrame:
    """Driver slug and code of every result row, from the flat column or the dict text."""
    return rs.nested_driver_ids(Tables(spark, root).race_results)


def race_key_codec(spark: SparkSession, root: str) -> DataFrame:
    """Race keys built and parsed back."""
    return rs.race_key_codec(Tables(spark, root).races)


def result_features(spark: SparkSession, root: str) -> DataFrame:
    """Clean results with label codes and recent form."""
    t = Tables(spark, root)
    return rs.result_features(t.race_results, t.races)


def results_stop_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Stop counts per result and stops without a result."""
    t = Tables(spark, root)
    return rs.results_stop_alignment(t.race_results, t.pit_stops)


def career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Career record per driver."""
    t = Tables(spark, root)
    return rs.career_stats(t.race_results, t.lap_timings)


def driver_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every driver with identity and career totals."""
    t = Tables(spark, root)
    return rs.driver_directory(t.drivers, t.race_results, t.lap_timings)


def race_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Races with lap data in calendar order."""
    t = Tables(spark, root)
    return rs.race_catalog(t.lap_timings, t.races)


def sanitize_records(spark: SparkSession, root: str) -> DataFrame:
    """The driver dimension cleaned of blank text, outer spaces and repeats."""
    return rs.sanitize_records(Tables(spark, root).drivers)
