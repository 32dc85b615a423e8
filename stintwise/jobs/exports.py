"""Jobs that write outputs: partitioned tables, JSON reports and manifests.

Every function takes the folder of raw tables and an output folder and
returns a small dict describing what it wrote (locations and row counts).
Row counts come from observations of the writes themselves, so each output
is computed once. A base used by several outputs is checkpointed to the
shared folder first, so the outputs read it instead of recomputing it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.jobs import features, quality, race, results, state, training
from stintwise.operators.tasks import TASKS
from stintwise.operators import quality as qa
from stintwise.operators import training as tr
from stintwise.operators.telemetry import telemetry_lap_summary
from stintwise.plans import strategy as sg
from stintwise.plans import transitions as rl
from stintwise.session import ensure_checkpoint_dir
from stintwise.sources.lake import write_partitioned
from stintwise.sources.tables import Tables
from stintwise.sources.versions import VersionStore


def _json(spark: SparkSession, payload: dict, path: str) -> str:
    """Write one JSON document as a text table (works on any shared file system)."""
    text = json.dumps(payload, sort_keys=True, default=str)
    spark.createDataFrame([(text,)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)
    return path


def _rows_json(df: DataFrame, path: str) -> str:
    # Only the finished rows go to one task, not the stage that makes them.
    df.repartition(1).write.mode("overwrite").json(path)
    return path


def _season_of(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).races.select("race_id", "season")


def export_state_vectors(spark: SparkSession, root: str, out: str) -> dict:
    """The per-lap state table, partitioned by season."""
    path = os.path.join(out, "state_vectors")
    return {"state_vectors": path,
            "rows": write_partitioned(state.state_vectors(spark, root), path, ["season"])}


def export_telemetry_summary(spark: SparkSession, root: str, out: str) -> dict:
    """The per-lap telemetry summary, partitioned by season."""
    path = os.path.join(out, "telemetry_lap_summary")
    summary = telemetry_lap_summary(Tables(spark, root).car_samples, with_season=True)
    return {"telemetry_lap_summary": path, "rows": write_partitioned(summary, path, ["season"])}


def export_plan_laps(spark: SparkSession, root: str, out: str) -> dict:
    """Plan lap costs partitioned by season, and rejected plans with their reason."""
    t = Tables(spark, root)
    laps = race.plan_lap_costs(spark, root).join(_season_of(spark, root), "race_id", "left")
    laps_path, rejected_path = os.path.join(out, "plan_laps"), os.path.join(out, "rejected_plans")
    rows = write_partitioned(laps, laps_path, ["season"])
    _rows_json(sg.plan_rejections(t.pit_plans).drop("stops"), rejected_path)
    return {"plan_laps": laps_path, "rows": rows, "rejected_plans": rejected_path}


def export_backtest(spark: SparkSession, root: str, out: str,
                    seasons: Sequence[int] = (2024,)) -> dict:
    """Per-car backtest rows (by season) and the one-row report as JSON."""
    ensure_checkpoint_dir(spark)
    state_rows = state.state_vectors(spark, root).checkpoint(eager=True)
    cars = sg.backtest_cars(state_rows, seasons).join(_season_of(spark, root), "race_id", "left")
    cars_path = os.path.join(out, "backtest_cars")
    rows = write_partitioned(cars.drop("stops", "actual_stops"), cars_path, ["season"])
    report = sg.strategy_backtest(state_rows, seasons).first().asDict()
    report_path = _json(spark, {"seasons": list(seasons), **report},
                        os.path.join(out, "backtest_report"))
    return {"backtest_cars": cars_path, "rows": rows, "report": report_path}


def export_transitions(spark: SparkSession, root: str, out: str,
                       seasons: Sequence[int] = tuple(range(2018, 2025))) -> dict:
    """Transitions partitioned by race, with the per-race counts as JSON."""
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    rows_df = rl.rl_transitions(state.state_vectors(spark, root), seasons).checkpoint(eager=True)
    path = os.path.join(out, "transitions")
    rows = write_partitioned(rows_df, path, ["race_id"])
    counts = rl.transition_counts(rows_df, t.races.where(F.col("season").isin(*seasons)))
    counts_path = _rows_json(counts, os.path.join(out, "transition_counts"))
    return {"transitions": path, "rows": rows, "counts": counts_path}


def export_training_features(spark: SparkSession, root: str, out: str) -> dict:
    """The training table and its two side tables from one base, plus a manifest."""
    ensure_checkpoint_dir(spark)
    base = training.base(spark, root).checkpoint(eager=True)
    outputs = {
        "training_features": base.select(*tr.TRAINING_COLUMNS, "season"),
        "degradation_curves": tr.degradation_curves(base),
        "undercut_windows": tr.undercut_windows(base).join(
            base.select("race_id", "season").distinct(), "race_id", "left"),
    }
    written = {}
    for name, df in outputs.items():
        path = os.path.join(out, name)
        parts = ["season"] if "season" in df.columns else []
        written[name] = {"path": path, "rows": write_partitioned(df, path, parts, name)}
    written["manifest"] = _json(spark, {k: v for k, v in written.items()},
                                os.path.join(out, "training_manifest"))
    return written


def export_shards(spark: SparkSession, root: str, out: str, shards: int = 4) -> dict:
    """Lap rows partitioned by shard, with one manifest row per shard.

    The shards are a new version of the store ``out/shards``, so those of an earlier export
    with more shards don't mix with them.
    """
    ensure_checkpoint_dir(spark)
    base = training.base(spark, root).checkpoint(eager=True)
    plan = tr.training_shards(base, shards)
    laps = base.select(*tr.TRAINING_COLUMNS).join(plan.select("race_id", "shard"), "race_id")
    store = VersionStore(spark, os.path.join(out, "shards"))
    version = store.release(laps, f"{shards} shards", ["shard"])
    written = store.read(version)
    manifest = written.groupBy("shard").agg(
        F.sort_array(F.collect_set("race_id")).alias("races"),
        F.count(F.lit(1)).alias("rows"))
    manifest_path = _rows_json(manifest, os.path.join(out, "shard_manifests"))
    return {"shards": store.path, "version": version, "rows": written.count(),
            "manifests": manifest_path}


def export_dataset_manifest(spark: SparkSession, root: str, out: str) -> dict:
    """Rows, columns and seasons of each feature dataset, with the task presets."""
    manifest = training.dataset_manifest(spark, root)
    path = _rows_json(manifest, os.path.join(out, "dataset_manifest"))
    return {"dataset_manifest": path, "task_presets": _task_manifest(spark, out)}


def _task_manifest(spark: SparkSession, out: str) -> str:
    return _json(spark, {name: task._asdict() for name, task in TASKS.items()},
                 os.path.join(out, "task_presets"))


def export_task_datasets(spark: SparkSession, root: str, out: str) -> dict:
    """The training tables of the preset tasks, a folder each, and what their columns are."""
    path = os.path.join(out, "tasks")
    rows = write_partitioned(training.task_datasets(spark, root), path, ["task"])
    return {"tasks": path, "rows": rows, "task_presets": _task_manifest(spark, out)}


def export_readiness(spark: SparkSession, root: str, out: str, min_races: int = 500) -> dict:
    """The training gate as JSON; ``passed`` tells the caller whether to train."""
    gate = training.training_readiness(spark, root, min_races).first().asDict()
    path = _json(spark, {"min_races": min_races, **gate}, os.path.join(out, "readiness"))
    return {"readiness": path, "passed": bool(gate["passed"])}


def export_date_split(spark: SparkSession, root: str, out: str,
                      train_end: str = training.DEFAULT_TRAIN_END_DATE,
                      val_end: str = training.DEFAULT_VAL_END_DATE) -> dict:
    """Training laps with their date split, partitioned by split (undated rows apart)."""
    t = Tables(spark, root)
    rows_df = tr.date_split_rows(training.base(spark, root), t.races, train_end, val_end)
    path = os.path.join(out, "date_split")
    rows = write_partitioned(
        rows_df.select(*tr.TRAINING_COLUMNS, "race_date",
                       F.coalesce(F.col("split"), F.lit("undated")).alias("split")),
        path, ["split"])
    return {"date_split": path, "rows": rows}


def export_quality_reports(spark: SparkSession, root: str, out: str) -> dict:
    """Validation, anomaly and bias reports as JSON, with their exit statuses."""
    t = Tables(spark, root)
    validation = quality.validation_suites(spark, root)
    anomalies = quality.anomaly_report(spark, root)
    outliers = qa.outlier_samples(qa.lap_time_outliers(t.session_laps, t.races))
    written = {
        "validation": _rows_json(validation, os.path.join(out, "validation_report")),
        "anomalies": _rows_json(anomalies, os.path.join(out, "anomaly_report")),
        "outlier_samples": _rows_json(outliers, os.path.join(out, "outlier_samples")),
        "bias": _rows_json(quality.bias_findings(spark, root), os.path.join(out, "bias_report")),
        "slices": _rows_json(quality.slice_stats(spark, root), os.path.join(out, "slice_stats")),
    }
    written["validation_status"] = qa.validation_status(
        spark.read.json(written["validation"]))
    written["anomaly_status"] = qa.anomaly_status(spark.read.json(written["anomalies"]))
    return written


def export_record_contracts(spark: SparkSession, root: str, out: str) -> dict:
    """Valid rows (contract columns), invalid rows with failed rules, and ten samples each."""
    t = Tables(spark, root)
    written = {}
    for name, df in (("race", t.races), ("driver", t.drivers), ("telemetry", t.car_samples)):
        checked = qa.checked_records(df, name)
        valid = os.path.join(out, "records", name, "valid")
        invalid = os.path.join(out, "records", name, "invalid")
        written[name] = {
            "valid": write_partitioned(checked.where(F.size("failures") == 0).drop("failures"),
                                       valid, [], f"{name}_valid"),
            "invalid": write_partitioned(checked.where(F.size("failures") > 0), invalid, [],
                                         f"{name}_invalid"),
            "samples": _rows_json(qa.sample_errors(checked),
                                  os.path.join(out, "records", name, "samples")),
        }
    written["summary"] = _rows_json(quality.record_contracts(spark, root),
                                    os.path.join(out, "records", "summary"))
    return written


def export_result_and_lap_features(spark: SparkSession, root: str, out: str) -> dict:
    """The lap feature and result feature tables, partitioned by season."""
    laps = features.lap_features(spark, root)
    res = results.result_features(spark, root)
    return {
        "lap_features": write_partitioned(laps, os.path.join(out, "lap_features"), ["season"],
                                          "lap_features"),
        "result_features": write_partitioned(res, os.path.join(out, "result_features"),
                                             ["season"], "result_features"),
    }
