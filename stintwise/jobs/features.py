"""Telemetry and lap-feature jobs over the tables stored under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators import laps as lp
from stintwise.operators import telemetry as tm
from stintwise.sources.tables import Tables

# Mid-range fuel burn in kg per lap, used when a job is not given one.
DEFAULT_FUEL_RATE = 1.8


def telemetry_lap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Throttle, brake, speed and DRS statistics per car, session and lap."""
    return tm.telemetry_lap_summary(Tables(spark, root).car_samples)


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Speed trace with short gaps filled linearly."""
    return tm.interpolate_gaps(Tables(spark, root).car_samples, "speed", 10)


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Plausible complete race laps joined to telemetry, with flags, fuel and style."""
    t = Tables(spark, root)
    return lp.clean_laps(t.session_laps, t.car_samples).select(*lp.CLEAN_COLUMNS)


def lap_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean laps with every derived per-lap feature (the wide table)."""
    t = Tables(spark, root)
    return lp.lap_feature_table(lp.clean_laps(t.session_laps, t.car_samples))


def lap_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time change, rolling degradation, race progress, stint changes, laps to pit."""
    return lap_feature_table(spark, root).select(*lp.LAP_DELTA_COLUMNS)


def lap_positions(spark: SparkSession, root: str) -> DataFrame:
    """Running time, recomputed position, overtakes and neighbour differences."""
    return lap_feature_table(spark, root).select(*lp.LAP_POSITION_COLUMNS)


def safety_car_laps(spark: SparkSession, root: str) -> DataFrame:
    """Safety-car laps, places gained five laps later and stops under them."""
    return lap_feature_table(spark, root).select(*lp.SAFETY_CAR_COLUMNS)


def lap_features(spark: SparkSession, root: str) -> DataFrame:
    """The per-lap model feature table."""
    return lap_feature_table(spark, root).select(*lp.LAP_FEATURE_COLUMNS)


def stint_features(spark: SparkSession, root: str, fuel_rate: float = DEFAULT_FUEL_RATE) -> DataFrame:
    """Tyre age within stints, time lost against the stint's first lap, fuel left."""
    return lp.stint_features(Tables(spark, root).session_laps, fuel_rate)


def training_lap_filter(spark: SparkSession, root: str) -> DataFrame:
    """Training-grade race laps."""
    t = Tables(spark, root)
    return lp.training_lap_filter(t.session_laps, t.races, t.race_results, t.drivers)


def era_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Lap time, throttle and speed standardised within each regulation era."""
    t = Tables(spark, root)
    return lp.era_standardize(lp.clean_laps(t.session_laps, t.car_samples))


def rebalance_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weighted and repeated training laps."""
    t = Tables(spark, root)
    return lp.rebalance_weights(lp.clean_laps(t.session_laps, t.car_samples))


def approx_driving_style(spark: SparkSession, root: str) -> DataFrame:
    """Driving style from approximate throttle tertiles."""
    t = Tables(spark, root)
    return lp.approx_driving_style(lp.clean_laps(t.session_laps, t.car_samples))


def lap_gear_changes(spark: SparkSession, root: str) -> DataFrame:
    """Gear changes and brake applications of every lap."""
    return tm.lap_gear_changes(Tables(spark, root).car_samples).drop("std_throttle")
