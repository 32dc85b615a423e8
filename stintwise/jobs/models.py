"""Model training, scoring and evaluation jobs over the tables under a root folder.

Fitting is the expensive step. ``strategy_fit`` and ``urgency_fit`` return what they
fitted; pass it on as ``fitted`` to score, evaluate or store the same model in several
jobs. A job without it fits its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.jobs.features import lap_feature_table
from stintwise.jobs.state import state_of_seasons
from stintwise.jobs.training import base as training_base
from stintwise.models import documented as dm
from stintwise.models import metrics as mt
from stintwise.models import strategy as sm
from stintwise.operators import laps as lp
from stintwise.operators import results as rs
from stintwise.operators import telemetry as tm
from stintwise.operators.training import circuit_codes
from stintwise.plans import strategy as sg
from stintwise.session import ensure_checkpoint_dir, work_dir
from stintwise.sources.tables import Tables


class StrategyFit(NamedTuple):
    """Prepared laps and the model fitted on them, None without training rows."""
    frame: DataFrame
    model: PipelineModel | None


class UrgencyFit(NamedTuple):
    """Lap sequences, the statistics that standardised them, and the model or None."""
    sequences: DataFrame
    statistics: DataFrame
    model: PipelineModel | None


# Error-report parameters when none are given: tolerance in label units and
# the validation MAE to compare against.
DEFAULT_TOLERANCE = 1.0
DEFAULT_BASELINE_MAE = 1.0


def strategy_frame(spark: SparkSession, root: str) -> DataFrame:
    """The strategy model's features, label and split, written to the shared folder.

    The frame feeds the fit and several reports; the checkpoint cuts its lineage, so a
    lost executor does not replay the whole state and feature build.
    """
    ensure_checkpoint_dir(spark)
    return sm.strategy_frame(training_base(spark, root)).checkpoint(eager=True)


def strategy_fit(spark: SparkSession, root: str, params: dict | None = None) -> StrategyFit:
    """The strategy model fitted on the tables; ``params`` replace boosting settings."""
    frame = strategy_frame(spark, root)
    return StrategyFit(frame, sm.fit_strategy(frame, params))


def strategy_model(spark: SparkSession, root: str, fitted: StrategyFit | None = None) -> DataFrame:
    """Blended boosted strategy score for every training lap."""
    frame, model = fitted or strategy_fit(spark, root)
    return sm.score_strategy(model, frame)


def regression_metrics(spark: SparkSession, root: str, fitted: StrategyFit | None = None) -> DataFrame:
    """Quality of the strategy score on the held-out season."""
    scored = strategy_model(spark, root, fitted).where(F.col("split") == "eval")
    return mt.regression_metrics(scored, "label", "strategy_score_pred")


def feature_importance(spark: SparkSession, root: str, fitted: StrategyFit | None = None) -> DataFrame:
    """Feature importances of the two blended strategy regressors."""
    return sm.feature_importance((fitted or strategy_fit(spark, root)).model, spark)


def model_roundtrip(spark: SparkSession, root: str, fitted: StrategyFit | None = None) -> DataFrame:
    """Predictions of the fitted strategy model before and after a save and reload."""
    fitted = fitted or strategy_fit(spark, root)
    frame, model = fitted
    keep = ["race_id", "driver_id", "lap_number"]
    if model is None:
        none = F.lit(None).cast("double")
        return frame.select(*keep, none.alias("pred_before"), none.alias("pred_after"))
    folder = work_dir(spark, "strategy-model")
    metrics = regression_metrics(spark, root, fitted).first().asDict()
    sm.save_with_card(model, folder, metrics, spark)
    reloaded = sm.load_model(folder)
    before = model.transform(frame).select(*keep, F.col("strategy_score_pred").alias("pred_before"))
    after = reloaded.transform(frame).select(*keep,
                                             F.col("strategy_score_pred").alias("pred_after"))
    return before.join(after, keep)


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-trial search of boosted-tree settings on the strategy features."""
    frame = strategy_frame(spark, root)
    prepared = frame.join(F.broadcast(circuit_codes(frame)), "circuit_ref", "left")
    return dm.tune_model(prepared, sm.STRATEGY_FEATURES)


def error_report(spark: SparkSession, root: str, tolerance: float = DEFAULT_TOLERANCE,
                 baseline_mae: float = DEFAULT_BASELINE_MAE,
                 fitted: StrategyFit | None = None) -> DataFrame:
    """Strategy-score error by tyre compound on the held-out season."""
    fitted = fitted or strategy_fit(spark, root)
    scored = strategy_model(spark, root, fitted).where(F.col("split") == "eval").join(
        fitted.frame.select("race_id", "driver_id", "lap_number", "tire_compound"),
        ["race_id", "driver_id", "lap_number"])
    return mt.error_report(scored, tolerance, baseline_mae)


def urgency_fit(spark: SparkSession, root: str, params: dict | None = None) -> UrgencyFit:
    """The pit classifier fitted on the tables; ``params`` replace boosting settings."""
    sequences, statistics = sm.urgency_frame(training_base(spark, root))
    ensure_checkpoint_dir(spark)
    sequences = sequences.checkpoint(eager=True)
    return UrgencyFit(sequences, statistics, sm.fit_urgency(sequences, params))


def pit_urgency_model(spark: SparkSession, root: str, fitted: UrgencyFit | None = None) -> DataFrame:
    """Stop probability from the last ten laps, with the urgent-stop flag."""
    fitted = fitted or urgency_fit(spark, root)
    return sm.score_urgency(fitted.model, fitted.sequences)


def classifier_metrics(spark: SparkSession, root: str, fitted: UrgencyFit | None = None) -> DataFrame:
    """Quality of the pit classifier on the held-out season."""
    scored = pit_urgency_model(spark, root, fitted).where(F.col("split") == "eval")
    return mt.classifier_metrics(scored, "label", "urgency")


def _lap_table(spark: SparkSession, root: str) -> DataFrame:
    return lap_feature_table(spark, root)


def driver_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Aggression, consistency and pressure per driver."""
    return dm.driver_profiles(_lap_table(spark, root))


def profile_validation(spark: SparkSession, root: str) -> DataFrame:
    """Driver profiles checked against observed laps."""
    return dm.profile_validation(_lap_table(spark, root))


def style_model(spark: SparkSession, root: str) -> DataFrame:
    """Driving-style tree predictions on lap features."""
    ensure_checkpoint_dir(spark)
    laps = _lap_table(spark, root).checkpoint(eager=True)
    return dm.style_model(laps, dm.driver_profiles(laps))


def confusion_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the style classifier on held-out rows."""
    scored = style_model(spark, root).where(F.col("split") == "test")
    return mt.confusion_report(scored)


def brake_bias_model(spark: SparkSession, root: str) -> DataFrame:
    """Scaled linear regression of braking share on lap features."""
    t = Tables(spark, root)
    laps = lp.lap_feature_table(lp.clean_laps(t.session_laps, t.car_samples))
    brake = tm.telemetry_lap_summary(t.car_samples.where(F.col("session_type") == "R")).select(
        "race_id", "driver", F.col("lap_number").cast("double").alias("lap_number"), "mean_brake")
    ensure_checkpoint_dir(spark)
    return dm.brake_bias_model(laps.join(brake, ["race_id", "driver", "lap_number"], "left")
                               .checkpoint(eager=True))


def trainer_features(spark: SparkSession, root: str) -> DataFrame:
    """Tyre, fuel, brake and style feature presets per clean lap."""
    t = Tables(spark, root)
    laps = lp.clean_laps(t.session_laps, t.car_samples)
    temps = lp.race_session_rows(t.session_laps).select(
        "race_id", "driver", "lap_number", "track_temp").dropDuplicates(
        ["race_id", "driver", "lap_number"])
    return dm.trainer_features(laps.join(temps, ["race_id", "driver", "lap_number"], "left"),
                               t.car_samples, t.races, t.session_laps)


def task_models(spark: SparkSession, root: str) -> DataFrame:
    """Validation metrics of the seven preset tasks."""
    t = Tables(spark, root)
    laps = lp.lap_feature_table(lp.clean_laps(t.session_laps, t.car_samples,
                                              telemetry=lp.TELEMETRY_EXTRAS))
    # Each task reads its table many times.
    ensure_checkpoint_dir(spark)
    return dm.task_models(laps.checkpoint(eager=True),
                          rs.result_features(t.race_results, t.races).checkpoint(eager=True))


def outcome_accuracy(spark: SparkSession, root: str,
                     seasons: Sequence[int] = (2024,)) -> DataFrame:
    """Predicted against actual finishing orders of the default strategy backtest."""
    t = Tables(spark, root)
    state = state_of_seasons(t, seasons)
    cars = sg.backtest_cars(state, seasons)
    actual = (rs.result_driver_ids(t.race_results.distinct())
              .where(F.col("driver_id").isNotNull()).select("race_id", "driver_id", "position"))
    return mt.outcome_accuracy(cars, actual)
