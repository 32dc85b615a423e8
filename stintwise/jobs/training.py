"""Training-table, split and transition jobs over the tables stored under a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.jobs.features import lap_features
from stintwise.jobs.state import state_of_seasons
from stintwise.operators import laps as lp
from stintwise.operators import results as rs
from stintwise.operators import tasks as tk
from stintwise.operators import training as tr
from stintwise.operators.state import state_vectors as build_state
from stintwise.plans import transitions as rl
from stintwise.sources.tables import Tables

# Split parameters used when a job is not given its own.
DEFAULT_SEED = 42
DEFAULT_TRAIN_END, DEFAULT_VAL_END = 2022, 2023
DEFAULT_TRAIN_END_DATE, DEFAULT_VAL_END_DATE = "2022-12-31", "2023-06-30"
DEFAULT_FRACTIONS = (0.7, 0.1, 0.2)
DEFAULT_SHARDS = 4


def _state(t: Tables) -> DataFrame:
    return build_state(t.lap_timings, t.pit_stops, t.session_laps, t.drivers)


def base(spark: SparkSession, root: str) -> DataFrame:
    """State rows joined to race metadata with raw deltas (all columns)."""
    t = Tables(spark, root)
    return tr.training_base(_state(t), t.races)


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """The model-training lap table."""
    return base(spark, root).select(*tr.TRAINING_COLUMNS)


def degradation_curves(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time change by compound and tyre age."""
    return tr.degradation_curves(base(spark, root))


def undercut_windows(spark: SparkSession, root: str) -> DataFrame:
    """Position change two laps after each logged stop."""
    return tr.undercut_windows(base(spark, root))


def context_features(spark: SparkSession, root: str) -> DataFrame:
    """Context columns of the training laps."""
    return tr.context_features(base(spark, root))


def lap_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Ten-lap feature histories with the pit label."""
    return tr.lap_sequences(base(spark, root))


def feature_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Sequence features standardised on the training seasons."""
    return tr.feature_standardize(base(spark, root))


def latest_season_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Latest season held out for evaluation."""
    return tr.latest_season_holdout(base(spark, root)).select(
        "race_id", "driver_id", "lap_number", "year", "split")


def random_split(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 70/10/20 split of the training laps by key hash."""
    return tr.random_split(base(spark, root), seed)


def date_split(spark: SparkSession, root: str, train_end: str = DEFAULT_TRAIN_END_DATE,
               val_end: str = DEFAULT_VAL_END_DATE) -> DataFrame:
    """Split summary of the training laps by race date."""
    t = Tables(spark, root)
    return tr.date_split(tr.training_base(_state(t), t.races), t.races, train_end, val_end)


def season_split(spark: SparkSession, root: str, train_end: int = DEFAULT_TRAIN_END,
                 val_end: int = DEFAULT_VAL_END) -> DataFrame:
    """Result feature rows split by season."""
    t = Tables(spark, root)
    return tr.season_split(rs.result_features(t.race_results, t.races), train_end, val_end)


def stratified_split(spark: SparkSession, root: str,
                     fractions: Sequence[float] = DEFAULT_FRACTIONS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Races split into train, validation and test within each circuit type."""
    return tr.stratified_split(Tables(spark, root).races, fractions, seed)


def training_shards(spark: SparkSession, root: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Contiguous chronological race shards."""
    return tr.training_shards(base(spark, root), shards)


def training_readiness(spark: SparkSession, root: str, min_races: int = 500) -> DataFrame:
    """The data-volume gate of a training run."""
    t = Tables(spark, root)
    samples = t.car_samples if t.exists("car_samples") else None
    return tr.training_readiness(t.races, t.lap_timings, t.pit_stops, samples, min_races)


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and seasons of the lap and result feature datasets."""
    t = Tables(spark, root)
    return tr.dataset_manifest({
        "lap_features": lap_features(spark, root),
        "result_features": rs.result_features(t.race_results, t.races)})


def task_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Features and target of every preset prediction task."""
    t = Tables(spark, root)
    laps = lp.lap_feature_table(lp.clean_laps(t.session_laps, t.car_samples,
                                              telemetry=lp.TELEMETRY_EXTRAS))
    return tk.task_datasets(laps, rs.result_features(t.race_results, t.races))


def rl_transitions(spark: SparkSession, root: str,
                   seasons: Sequence[int] = tuple(range(2018, 2025))) -> DataFrame:
    """State-action-reward transitions between consecutive laps."""
    return rl.rl_transitions(state_of_seasons(Tables(spark, root), seasons), seasons)


def transition_counts(spark: SparkSession, root: str,
                      seasons: Sequence[int] = tuple(range(2018, 2025))) -> DataFrame:
    """Transitions per race, 0 for races without data."""
    t = Tables(spark, root)
    chosen = t.races.where(F.col("season").isin(*seasons))
    return rl.transition_counts(rl.rl_transitions(state_of_seasons(t, seasons), seasons), chosen)
