"""Quality, profiling, anomaly and bias jobs over the tables stored under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.functions.constants import SESSION_TYPES, VALID_LAP_COMPOUNDS
from stintwise.operators import bias as bi
from stintwise.operators import quality as qa
from stintwise.sources.tables import Tables, landed_table

# Parameters of the freshness report when none are given: the check time
# and the samples expected per race day (about one race of telemetry).
DEFAULT_AS_OF = "2026-01-01 00:00:00"
DEFAULT_EXPECTED_ROWS = 45000


def validation_suites(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every raw-data check with failed and total counts."""
    return qa.validation_suites(*[landed_table(spark, root, name) for name in (
        "lap_timings", "car_samples", "race_results", "pit_stops")])


def unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    """Compounds and session types of session laps that aren't known ones, with examples."""
    return qa.unexpected_values(Tables(spark, root).session_laps, {
        "compound": VALID_LAP_COMPOUNDS, "session_type": SESSION_TYPES})


def record_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Validity of race, driver and telemetry rows under their record contracts."""
    frames = {name: landed_table(spark, root, name) for name in ("races", "drivers", "car_samples")}
    if unread := [name for name, df in frames.items() if df is None]:
        raise ValueError(f"tables that can't be read: {unread}")
    return qa.record_contracts(*frames.values())


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Graded quality score of the telemetry table."""
    return qa.quality_score(Tables(spark, root).car_samples)


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Column profiles of the session lap and telemetry tables."""
    t = Tables(spark, root)
    return qa.profile_columns({"session_laps": t.session_laps, "car_samples": t.car_samples})


def profile_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent values of the text columns of the session lap and telemetry tables."""
    t = Tables(spark, root)
    return qa.profile_top_values({"session_laps": t.session_laps, "car_samples": t.car_samples})


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-pass sketched profile of the telemetry table's numeric columns."""
    return qa.approx_column_profile(Tables(spark, root).car_samples)


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time outliers, rule violations and races without telemetry."""
    t = Tables(spark, root)
    return qa.anomaly_report(t.session_laps, t.races, t.car_samples, t.pit_stops)


def freshness_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                     expected_rows: int = DEFAULT_EXPECTED_ROWS) -> DataFrame:
    """Daily telemetry completeness and age."""
    return qa.freshness_report(Tables(spark, root).car_samples, as_of, expected_rows)


def best_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Lowest-loss checkpoint of every training run."""
    return qa.best_checkpoints(Tables(spark, root).run_checkpoints)


def slice_stats(spark: SparkSession, root: str) -> DataFrame:
    """Representation statistics of race laps per slice."""
    t = Tables(spark, root)
    return bi.slice_stats(t.lap_timings, t.races, t.race_results, t.session_laps)


def bias_findings(spark: SparkSession, root: str) -> DataFrame:
    """Absent, under-represented and mostly-missing slices."""
    return bi.bias_findings(slice_stats(spark, root))


def runs_without_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Training runs whose checkpoints all lack a validation loss, as errors."""
    return qa.runs_without_checkpoint(Tables(spark, root).run_checkpoints)
