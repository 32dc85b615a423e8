"""Laws and tolerances of the approximate, seeded and model-metric jobs."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.functions import frames
from stintwise.jobs import features, quality, results, training
from stintwise.operators import laps as lp
from stintwise.operators import training as tr
from stintwise.operators.tasks import TASKS
from stintwise.sources import stores
from stintwise.sources.tables import Tables


def _rank_error(values, q, p):
    values = np.sort(values)
    lo = np.searchsorted(values, q, side="left")
    hi = np.searchsorted(values, q, side="right")
    target = p * len(values)
    return 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


def test_approx_driving_style_within_rank_error(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    t = Tables(spark, root)
    clean = lp.clean_laps(t.session_laps, t.car_samples)
    approx = {(r["race_id"], r["driver"], r["lap_number"]): r
              for r in lp.approx_driving_style(clean).collect()}
    exact = clean.select("race_id", "driver", "lap_number", "mean_throttle", "driving_style").collect()
    values = np.array([r["mean_throttle"] for r in exact])
    q33e, q66e = np.quantile(values, [0.33, 0.66])
    any_row = next(iter(approx.values()))
    for q, p in ((any_row["q33"], 0.33), (any_row["q66"], 0.66)):
        assert _rank_error(values, q, p) <= 0.01 * len(values)
    for r in exact:
        a = approx[(r["race_id"], r["driver"], r["lap_number"])]
        if a["driving_style"] != r["driving_style"]:
            v = r["mean_throttle"]
            between = (min(q33e, a["q33"]) <= v <= max(q33e, a["q33"])
                       or min(q66e, a["q66"]) <= v <= max(q66e, a["q66"]))
            assert between


def test_approx_profile_against_exact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = {r["column_name"]: r for r in quality.approx_column_profile(spark, root).collect()}
    samples = Tables(spark, root).car_samples
    pdf = samples.toPandas()
    for name, r in approx.items():
        col = pdf[name].dropna().astype(float).to_numpy()
        assert r["rows"] == len(pdf) and r["nulls"] == len(pdf) - len(col)
        assert math.isclose(r["mean_value"], col.mean(), rel_tol=1e-9)
        for key, p in (("p25", 0.25), ("median_value", 0.5), ("p75", 0.75)):
            assert _rank_error(col, r[key], p) <= 0.01 * len(pdf)
        distinct = len(np.unique(col))
        assert abs(r["approx_distinct"] - distinct) <= 0.05 * distinct + 1


def test_random_split_shares(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    split = training.random_split(spark, root, 11)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    total = sum(counts.values())
    assert total >= 10000
    for name, frac in (("train", 0.7), ("val", 0.1), ("test", 0.2)):
        assert abs(counts.get(name, 0) / total - frac) <= 0.02


def test_stratified_split_counts(spark, data_dir):
    rows = [(i, "monaco_x" if i % 3 == 0 else ("marina_bay" if i % 3 == 1 else "spa"))
            for i in range(61)]
    races = spark.createDataFrame(rows, "race_id long, circuit_ref string")
    split = tr.stratified_split(races, (0.6, 0.1, 0.3), 5)
    again = tr.stratified_split(races.orderBy(F.desc("race_id")).repartition(7), (0.6, 0.1, 0.3), 5)
    assert sorted(split.collect()) == sorted(again.collect())
    out = split.groupBy("stratum").pivot("split", ["train", "val", "test"]).count().na.fill(0).collect()
    assert {r["stratum"] for r in out} == {"street", "mixed", "permanent"}
    for r in out:
        n = r["train"] + r["val"] + r["test"]
        for name, share in (("train", 0.6), ("val", 0.1), ("test", 0.3)):
            assert abs(r[name] - n * share) <= 1


def test_report_store_replaces_only_written_datasets(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    report = stores.as_report(quality.validation_suites(spark, root), "validation")
    store = os.path.join(scratch, "reports")
    stores.write_reports(report, store)
    first = sorted(stores.read_reports(spark, store).collect())
    stores.write_reports(report, store)
    assert sorted(stores.read_reports(spark, store).collect()) == first
    laps_only = report.where(F.col("dataset") == "laps").withColumn("report", F.lit("again"))
    stores.write_reports(laps_only, store)
    after = stores.read_reports(spark, store)
    assert after.where("dataset = 'laps'").select("report").distinct().first()[0] == "again"
    assert after.where("dataset != 'laps'").count() == len([r for r in first if r[0] != "laps"])


def test_lap_features_laws(spark, data_dir):
    df = features.lap_features(spark, os.path.join(data_dir, "sf0.1"))
    row = df.agg(F.min("lap_time"), F.max("lap_time"), F.min("lap_time_delta"),
                 F.max("lap_time_delta"), F.min("fuel_load_pct"), F.max("fuel_load_pct")).first()
    assert 60 < row[0] and row[1] < 200 and -5 <= row[2] and row[3] <= 5
    assert 0 <= row[4] and row[5] <= 1
    assert df.select("driving_style").distinct().count() <= 3
    assert df.groupBy("race_id", "driver", "lap_number").count().where("count > 1").count() == 0
    gaps = df.groupBy("race_id", "lap_number").agg(F.max("position").alias("m"),
                                                    F.count(F.lit(1)).alias("n"))
    assert gaps.where("m != n").count() == 0


def test_numbers_run_through_all_parts(spark):
    rows = [(None if i % 5 == 0 else i % 3, i % 4, i) for i in range(80)]
    df = spark.createDataFrame(rows, "g int, part int, id int").repartition(5)
    found = {r.id: (r.number, r.total) for r in frames.numbered(df, ["g"], F.col("part"), ["id"]).collect()}
    for g in {r[0] for r in rows}:
        own = sorted((r[1], r[2]) for r in rows if r[0] == g)
        assert [found[i] for _, i in own] == [(k + 1, len(own)) for k in range(len(own))]


def test_no_task_orders_all_races(spark, sf001):
    for job in (results.race_catalog, training.training_shards, training.stratified_split):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "_part#" in plan and "ntile" not in plan


def test_task_datasets_hold_every_target(spark, sf01):
    found = training.task_datasets(spark, sf01)
    t = Tables(spark, sf01)
    wide = lp.lap_feature_table(lp.clean_laps(t.session_laps, t.car_samples,
                                              telemetry=lp.TELEMETRY_EXTRAS))
    counts = {r.task: r["count"] for r in found.groupBy("task").count().collect()}
    assert set(counts) == set(TASKS)
    want = wide.agg(*[F.count(t.target).alias(n) for n, t in TASKS.items() if t.table == "laps"]).first()
    assert {n: counts[n] for n in want.asDict()} == want.asDict()
    lap = wide.where("sc_position_change is not null").first()
    row = found.where((F.col("task") == "safety_car") & (F.col("race_id") == lap.race_id)
                      & (F.col("driver") == lap.driver) & (F.col("lap_number") == lap.lap_number)).first()
    assert row.target == lap.sc_position_change
    assert row.features == [None if lap[f] is None else float(lap[f]) for f in TASKS["safety_car"].features]
